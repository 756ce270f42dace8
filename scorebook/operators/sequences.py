"""Ordered window computations that stay parallel under key skew.

A window sorts all rows of a key in one task. ``lay_out`` splits the rows of each hot key into
slices of bounded size. A ``Timeline`` then runs the window within each slice, and passes only
boundary rows or per-slice aggregates through the window over the whole key. The results are
identical to those of a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorebook.operators.groups import join_lookup
from scorebook.storage import materialize, materialize_with_metrics

# A single task sorts this many rows quickly, so only larger keys are worth slicing.
HOT_KEY_ROWS = 20_000


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more than ``HOT_KEY_ROWS`` rows. Reads only the key columns."""
    return (
        rows.groupBy(*keys).count().filter(F.col("count") > HOT_KEY_ROWS).drop("count")
    )


def lay_out(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, "Timeline"]:
    """Materialize the rows, slice any hot keys, and return the result with its ``Timeline``.

    ``order`` must be unique within a key. Rows of hot keys are numbered by a distributed sort, so
    slices stay small even when timestamps are clustered. The numbering depends on that sort's
    partitioning, so it is materialized to keep it stable.
    """
    materialized = materialize(rows)
    hot_keys, metrics = materialize_with_metrics(
        find_hot_keys(materialized, keys), keys=F.count("*")
    )
    if not metrics["keys"]:
        return materialized, Timeline(keys, order)
    slice_id = F.expr(f"monotonically_increasing_id() DIV {HOT_KEY_ROWS}")
    sorted_hot_rows = join_lookup(materialized, hot_keys, keys, "left_semi").orderBy(
        *keys, *order
    )
    sliced = materialize(sorted_hot_rows.withColumn("_slice", slice_id))
    combined = join_lookup(materialized, hot_keys, keys, "left_anti").unionByName(
        sliced, allowMissingColumns=True
    )
    return combined, Timeline(keys, order, is_sliced=True)


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and sorted by ``order``, ascending by default.

    If ``is_sliced``, the rows have a ``_slice`` column, which is null for keys that were not split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool = False
    backwards: bool = False

    def reversed(self) -> "Timeline":
        """Return the timeline in reverse order, so running aggregates cover the following rows."""
        return replace(self, backwards=not self.backwards)

    def look_around(
        self,
        rows: DataFrame,
        max_offset: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add window columns that read at most ``max_offset`` preceding and following rows.

        Only rows within ``max_offset`` of a slice boundary read across it, and their inputs all lie
        within twice that distance of a boundary. No other rows go through the whole-key window.
        """
        key_window = self._window()
        slice_window = self._window("_slice")
        if not self.is_sliced:
            return rows.withColumns(dict(build_columns(key_window)))

        def is_near_boundary(distance: int) -> Column:
            near_start = F.lag(F.lit(False), distance, True).over(slice_window)
            near_end = F.lead(F.lit(False), distance, True).over(slice_window)
            return F.isnotnull("_slice") & (near_start | near_end)

        flags = {
            "_edge": is_near_boundary(max_offset),
            "_in_view": is_near_boundary(2 * max_offset),
        }
        interior_rows = rows.withColumns(
            {**flags, **build_columns(slice_window)}
        ).filter("NOT _edge")
        context_rows = (
            rows.filter(F.isnotnull("_slice")).withColumns(flags).filter("_in_view")
        )
        boundary_rows = context_rows.withColumns(
            dict(build_columns(key_window))
        ).filter("_edge")
        return interior_rows.unionByName(boundary_rows).drop(*flags)

    def with_previous(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``previous``, a struct of the preceding row's ``columns``, or null if none exists."""
        return self.look_around(
            rows, 1, lambda window: {"previous": F.lag(F.struct(*columns)).over(window)}
        )

    def accumulate(
        self, rows: DataFrame, **totals: tuple[Callable[[str], Column], Column]
    ) -> DataFrame:
        """Add running aggregates up to and including each row, as ``name=(aggregate, value)``.

        Each aggregate must be able to merge its own partial results, like ``sum``, ``min`` and
        ``max``, because every slice starts with a carry row that aggregates all preceding slices.
        """

        def build_running_aggs(window: WindowSpec, frame_end: int) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: agg_func(name).over(frame)
                for name, (agg_func, _) in totals.items()
            }

        with_values = rows.withColumns(
            {name: value for name, (_, value) in totals.items()}
        )
        if not self.is_sliced:
            return with_values.withColumns(
                build_running_aggs(self._window(), Window.currentRow)
            )

        cross_slice_window = Window.partitionBy(*self.keys).orderBy(
            *self._sorted(["_slice"])
        )
        carry_rows = (
            with_values.filter(F.isnotnull("_slice"))
            .groupBy(*self.keys, "_slice")
            .agg(
                *(agg_func(name).alias(name) for name, (agg_func, _) in totals.items())
            )
            .withColumns(build_running_aggs(cross_slice_window, -1))
            .withColumn("_carried", F.lit(True))
        )
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            F.asc_nulls_last("_carried"), *self._sorted(self.order)
        )
        return (
            with_values.unionByName(carry_rows, allowMissingColumns=True)
            .withColumns(build_running_aggs(slice_window, Window.currentRow))
            .filter(F.isnull("_carried"))
            .drop("_carried")
        )

    def trailing_count(
        self, rows: DataFrame, time_col: str, lookback_micros: int, name: str
    ) -> DataFrame:
        """Add a count of strictly earlier rows with the same key within ``lookback_micros``.

        The lookback can span many slices, so on a sliced timeline each row increments a running
        count just after its timestamp and decrements it just after the lookback expires. This
        reslices the data and drops ``_slice``, so the result cannot be used with this timeline.
        """
        micros = F.unix_micros(time_col)
        if not self.is_sliced:
            time_window = Window.partitionBy(*self.keys).orderBy(micros)
            preceding_count, expired_count = (
                F.count("*").over(
                    time_window.rangeBetween(Window.unboundedPreceding, -offset - 1)
                )
                for offset in (0, lookback_micros)
            )
            return rows.withColumn(name, preceding_count - expired_count)

        delta_expr = F.stack(
            F.lit(2), micros + 1, F.lit(1), micros + lookback_micros + 1, F.lit(-1)
        )
        deltas = (
            rows.select(*self.keys, delta_expr.alias("_at", "_step"))
            .groupBy(*self.keys, "_at")
            .agg(F.sum("_step").alias("_step"))
        )
        # Delta rows have null order columns, so they sort before data rows with the same timestamp.
        timestamped = rows.drop("_slice").withColumn("_at", micros)
        combined = timestamped.unionByName(deltas, allowMissingColumns=True)
        events, timeline = lay_out(combined, self.keys, ["_at", *self.order])
        with_counts = timeline.accumulate(
            events, **{name: (F.sum, F.zeroifnull("_step"))}
        )
        return with_counts.filter(F.isnull("_step")).drop("_at", "_step", "_slice")

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *self._sorted(self.order)
        )

    def _sorted(self, columns: Sequence[str]) -> list[Column]:
        return [F.desc(name) if self.backwards else F.asc(name) for name in columns]
