"""Pre-match and half-time models of home win, draw and away win probabilities."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.appearances import explode_team_appearances
from scorebook.functions.conditions import (
    has_half_time_score,
    has_kickoff,
    has_result,
    has_valid_score,
    is_dated_result,
    is_finished,
)
from scorebook.functions.results import RESULTS
from scorebook.functions.times import utc_date, utc_midnight
from scorebook.schemas import LEAGUE
from scorebook.storage import materialize

# Predicted probability columns, in the same order as RESULTS.
PROBABILITY_COLUMNS = ("p_home", "p_draw", "p_away")

# Pseudo-count of drawn matches, which shrinks the strength of teams with few results towards 0.
PRIOR_MATCHES = 10

# Match columns required by the models and their reports.
MODEL_INPUT_COLUMNS = (
    "match_id",
    *LEAGUE,
    "match_timestamp",
    "status",
    "home_result",
    *(
        f"{side}_{name}"
        for side in ("home", "away")
        for name in ("team_id", "team_name", "score")
    ),
)

_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class OutcomeModel:
    """Multinomial logistic regression of ``home_result`` on features given as SQL expressions."""

    features: tuple[str, ...]

    def train(self, results: DataFrame) -> LogisticRegressionModel:
        """Fit on matches with a known result.

        Matches with the same label and features (to two decimals) become one weighted example, so
        the optimizer iterates over a small table. One all-zero example per class ensures that all
        three classes are present, however few matches there are.
        """
        rounded_features = F.array(*(F.round(feature, 2) for feature in self._values()))
        label = F.array_position(F.lit(list(RESULTS)), F.col("home_result")) - 1
        pseudo_examples = results.sparkSession.range(
            len(RESULTS), numPartitions=1
        ).select(F.lit([0.0] * len(self.features)), "id")
        examples = materialize(
            results.select(rounded_features.alias("values"), label.alias("label"))
            .union(pseudo_examples)
            .groupBy("values", "label")
            .count()
        )
        estimator = LogisticRegression(
            family="multinomial", weightCol="count", regParam=0.002, tol=1e-5
        )
        return estimator.fit(examples.withColumn("features", array_to_vector("values")))

    def predict(self, model: LogisticRegressionModel, matches: DataFrame) -> DataFrame:
        """Add the three outcome probabilities, which sum to 1 and are smoothed to stay above 0."""
        features = array_to_vector(F.array(*self._values()))
        predictions = model.transform(matches.withColumn("features", features))
        remaining_mass = 1 - len(PROBABILITY_COLUMNS) * _MIN_PROBABILITY
        probability_exprs = (
            (_MIN_PROBABILITY + remaining_mass * F.col("chances")[i]).alias(name)
            for i, name in enumerate(PROBABILITY_COLUMNS)
        )
        with_probabilities = predictions.withColumn(
            "chances", vector_to_array("probability")
        )
        return with_probabilities.select(*matches.columns, *probability_exprs)

    def backtest(self, results: DataFrame, cutoff: str, model_path: str) -> DataFrame:
        """Train on matches before ``cutoff``, save the model, and score the held-out matches."""
        before_cutoff = kicked_off_before(cutoff)
        self.train(results.filter(before_cutoff)).write().overwrite().save(model_path)
        return self.predict(
            LogisticRegressionModel.load(model_path), results.filter(~before_cutoff)
        )

    def _values(self) -> list[Column]:
        return [F.expr(feature).cast("double") for feature in self.features]


_HALF_TIME_LEAD_SQL = "greatest(-3, least(3, home_score_ht - away_score_ht))"

PRE_MATCH_MODEL = OutcomeModel(("strength_gap", "abs(strength_gap)"))
HALF_TIME_MODEL = OutcomeModel(
    (_HALF_TIME_LEAD_SQL, f"abs({_HALF_TIME_LEAD_SQL})", f"sign({_HALF_TIME_LEAD_SQL})")
)


def kicked_off_before(cutoff: str) -> Column:
    """Return whether a match started before the ``cutoff`` date (YYYY-MM-DD, UTC)."""
    return F.col("match_timestamp") < utc_midnight(cutoff)


def with_strength_gap(matches: DataFrame, known_until: str | None = None) -> DataFrame:
    """Add ``strength_gap``: the home team's running mean goal difference minus the away team's.

    To prevent target leakage, only results from earlier days and before ``known_until`` are used.
    Unplayed and undated matches sort last. Each team's window partition has one row per day,
    regardless of how many matches it played.
    """
    is_known_result = is_finished() & has_valid_score()
    if known_until is not None:
        is_known_result &= kicked_off_before(known_until)
    max_date = F.lit(date.max.isoformat()).cast("date")
    match_date = F.coalesce(
        F.when(is_finished(), utc_date("match_timestamp")), max_date
    )
    dated_matches = materialize(
        matches.select(*MODEL_INPUT_COLUMNS, match_date.alias("day"))
    )
    team_window = Window.partitionBy("team_id").orderBy("day")
    preceding_days = team_window.rowsBetween(Window.unboundedPreceding, -1)
    mean_margin = F.sum("margin").over(preceding_days) / (
        F.sum("scored").over(preceding_days) + PRIOR_MATCHES
    )
    strengths = materialize(
        explode_team_appearances(dated_matches)
        .groupBy("team_id", "day")
        .agg(
            F.sum(F.when(is_known_result, F.col("goal_difference"))).alias("margin"),
            F.count_if(is_known_result).alias("scored"),
        )
        .select("team_id", "day", F.zeroifnull(mean_margin).alias("strength"))
    )
    for side in ("home", "away"):
        side_strengths = strengths.toDF(f"{side}_team_id", "day", f"{side}_strength")
        dated_matches = dated_matches.join(side_strengths, [f"{side}_team_id", "day"])
    return dated_matches.selectExpr(
        *MODEL_INPUT_COLUMNS, "home_strength - away_strength AS strength_gap"
    )


def backtest_before_kickoff(
    matches: DataFrame, cutoff: str, model_path: str
) -> DataFrame:
    """Train the pre-match model on results before ``cutoff`` and score those on or after it."""
    results = with_strength_gap(matches.filter(is_dated_result()))
    predictions = PRE_MATCH_MODEL.backtest(results, cutoff, model_path)
    return predictions.select("match_id", "home_result", *PROBABILITY_COLUMNS)


def backtest_at_half_time(
    matches: DataFrame, cutoff: str, model_path: str
) -> DataFrame:
    """Train the half-time model on results before ``cutoff`` and score those on or after it."""
    results = matches.filter(
        is_finished() & has_kickoff() & has_half_time_score() & has_result()
    )
    output_cols = ("match_id", "home_score_ht", "away_score_ht", "home_result")
    model_input = materialize(results.select(*output_cols, "match_timestamp"))
    return HALF_TIME_MODEL.backtest(model_input, cutoff, model_path).select(
        *output_cols, *PROBABILITY_COLUMNS
    )
