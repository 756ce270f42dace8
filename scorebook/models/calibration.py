"""Evaluate the calibration of predicted probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.results import RESULTS
from scorebook.models.outcomes import PROBABILITY_COLUMNS


def reliability_table(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted probability with observed frequency for each result and probability bin.

    ``surprise`` is the z-score of the difference. An absolute value above about 3 indicates that
    the model is miscalibrated in that bin, regardless of its overall loss.
    """
    result_probabilities = (
        F.struct(F.lit(result).alias("result"), F.col(name).alias("chance"))
        for result, name in zip(RESULTS, PROBABILITY_COLUMNS)
    )
    probability = F.col("chance")
    observed = (F.col("result") == F.col("home_result")).cast("int")
    bin_index = F.least(F.floor(probability * n_bins), F.lit(n_bins - 1))
    standard_error = F.sqrt(F.sum(probability * (1 - probability)))
    return (
        predictions.select("home_result", F.inline(F.array(*result_probabilities)))
        .groupBy("result", (bin_index / n_bins).alias("band_start"))
        .agg(
            F.count("*").alias("predictions"),
            F.avg(probability).alias("mean_chance"),
            F.avg(observed).alias("observed_share"),
            F.try_divide(F.sum(observed - probability), standard_error).alias(
                "surprise"
            ),
        )
    )
