"""Write-audit-publish workflow for the marts, with a separate publish decision per league."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.marts.results import match_facts, match_results
from scorebook.marts.staging import cast_staged, deduplicate_matches
from scorebook.marts.teams import sum_home_away_totals, rank_teams
from scorebook.operators.groups import semi_join, join_lookup
from scorebook.plans.league_refresh import LEAGUE_BUCKETS
from scorebook.quality.data_tests import (
    MODEL_TESTS,
    TEST_KEY,
    count_failures,
    find_violations,
)
from scorebook.schemas import BIGINT, LEAGUE, RAW_MATCHES_SCHEMA, TEXT, record
from scorebook.sources.keyed_table import KeyedTable
from scorebook.sources.tables import replace_parquet
from scorebook.storage import empty_table, join_path, materialize, scratch_scope

_ROW_KEY = (*LEAGUE, "row_key")


class AuditedMarts:
    """The published ``facts`` and ``teams`` marts for all leagues.

    A league's facts, teams and test failures share one table, so they are committed atomically.
    The latest run's ``candidates``, ``test_results`` and rejected (``held``) candidates are stored
    alongside it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        empty_results = match_results(
            cast_staged(empty_table(spark, RAW_MATCHES_SCHEMA))
        )
        schema = record(
            **{name: RAW_MATCHES_SCHEMA[name].dataType for name in LEAGUE},
            row_key=TEXT,
            fact=match_facts(empty_results).schema,
            team=sum_home_away_totals(empty_results).schema.add(
                "league_position", BIGINT
            ),
            test=record(**dict.fromkeys(TEST_KEY, TEXT), failures=BIGINT),
        )
        live_path = join_path(root, "live")
        self._live = KeyedTable(
            spark, live_path, schema.toNullable(), _ROW_KEY, LEAGUE, LEAGUE_BUCKETS
        )

    def facts(self) -> DataFrame:
        """Return the published fact table."""
        return _unpack_rows(self._live.read(), "fact")

    def teams(self) -> DataFrame:
        """Return the published team table."""
        return _unpack_rows(self._live.read(), "team")

    def publish(self, raw_matches: DataFrame, hold_back: bool = True) -> DataFrame:
        """Rebuild, audit and publish each league in ``raw_matches``, and return the decisions.

        A league is HELD and keeps its live version if any test has more failures than in that
        version. Otherwise, or if ``hold_back`` is false, it is PUBLISHED. Other leagues are
        unchanged.
        """
        with scratch_scope() as keep:
            leagues = materialize(raw_matches.select(*LEAGUE).distinct())
            candidates = self._store("candidates", _build_and_test(raw_matches))
            live = semi_join(self._live.read(near=leagues), leagues, LEAGUE)
            test_results = self._store(
                "test_results", _compare_test_failures(leagues, live, candidates)
            )
            should_hold = F.bool_or(
                F.col("failures_after") > F.col("failures_before")
            ) & F.lit(hold_back)
            decisions = keep(
                test_results.groupBy(*LEAGUE).agg(
                    F.when(should_hold, "HELD")
                    .otherwise("PUBLISHED")
                    .alias("decision"),
                    *(
                        F.sum(name).alias(name)
                        for name in ("failures_before", "failures_after")
                    ),
                )
            )
            held, approved = (
                decisions.filter(f"decision = '{d}'") for d in ("HELD", "PUBLISHED")
            )
            self._store("held", semi_join(candidates, held, LEAGUE))
            deleted_keys = join_lookup(
                live.select(*_ROW_KEY), candidates, _ROW_KEY, "left_anti"
            )
            changes = candidates.withColumn("deleted", F.lit(False)).unionByName(
                deleted_keys.withColumn("deleted", F.lit(True)),
                allowMissingColumns=True,
            )
            self._live.commit(semi_join(changes, approved, LEAGUE))
        return decisions

    def describe(self, leagues: DataFrame, decisions: DataFrame) -> DataFrame:
        """Return each league's publish decision (UNTOUCHED if none) and its published totals."""
        combined = self._live.read().unionByName(
            leagues.select(*LEAGUE), allowMissingColumns=True
        )
        totals = combined.groupBy(*LEAGUE).agg(
            F.zeroifnull(F.sum("test.failures")).alias("failures"),
            F.count("fact").alias("fact_rows"),
            F.count("team").alias("team_rows"),
            F.expr("zeroifnull(sum(fact.home_points + fact.away_points)) AS points"),
        )
        return join_lookup(totals, decisions, LEAGUE, "left").select(
            *LEAGUE,
            F.coalesce("decision", F.lit("UNTOUCHED")).alias("decision"),
            F.coalesce("failures_before", "failures").alias("failures_before"),
            F.coalesce("failures_after", "failures").alias("failures_after"),
            *("fact_rows", "team_rows", "points"),
        )

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return replace_parquet(df, join_path(self.root, name))


def _build_and_test(raw_matches: DataFrame) -> DataFrame:
    """Build each league's facts, teams and test failures as structs keyed by ``row_key``."""
    staged = materialize(
        cast_staged(deduplicate_matches(raw_matches, within=LEAGUE), LEAGUE)
    )
    facts = match_facts(match_results(staged), LEAGUE)
    teams = materialize(rank_teams(match_results(staged), LEAGUE))
    models = {"stg_matches": staged, "fct_matches": facts, "dim_teams": teams}
    failures = count_failures(
        find_violations(models, MODEL_TESTS, LEAGUE), LEAGUE
    ).drop("failing_rows")

    # A renamed team has several rows, so team_id alone is not a unique key.
    row_number = F.row_number().over(
        Window.partitionBy(*LEAGUE, "team_id").orderBy(*teams.columns)
    )
    packed_dfs = (
        _pack_rows(facts, "fact", "match_id"),
        _pack_rows(teams, "team", "team_id", row_number),
        _pack_rows(failures, "test", *TEST_KEY),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), packed_dfs
    )


def _compare_test_failures(
    leagues: DataFrame, live: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the live and candidate failure counts for each league and test."""
    all_tests = F.inline(F.array(*(F.struct(*test.labels()) for test in MODEL_TESTS)))
    combined = leagues.select(*LEAGUE, all_tests)
    agg_exprs = []
    for name, version in (("failures_before", live), ("failures_after", candidates)):
        failures = _unpack_rows(version, "test").withColumnRenamed("failures", name)
        combined = combined.unionByName(failures, allowMissingColumns=True)
        agg_exprs.append(F.zeroifnull(F.sum(name)).alias(name))
    return combined.groupBy(*LEAGUE, *TEST_KEY).agg(*agg_exprs)


def _pack_rows(df: DataFrame, row_type: str, *keys: Column | str) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in LEAGUE)).alias(
        row_type
    )
    return df.select(
        *LEAGUE, F.concat_ws(" ", F.lit(row_type), *keys).alias("row_key"), payload
    )


def _unpack_rows(df: DataFrame, row_type: str) -> DataFrame:
    return df.filter(F.isnotnull(row_type)).select(*LEAGUE, f"{row_type}.*")
