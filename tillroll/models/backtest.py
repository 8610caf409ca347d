"""Backtesting utilities for evaluating models on a holdout of the most recent days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import safe_ratio
from tillroll.functions.columns import explode_records
from tillroll.operators.running import running_sums

# Arbitrary cutoff date used when the input is empty.
_FALLBACK_CUTOFF = date(2000, 1, 1)


def get_training_cutoff(df: DataFrame, days: int, date_col: str = "day") -> date:
    """Return the last training date when the final ``days`` days are held out."""
    return df.agg(F.date_sub(F.max(date_col), days)).first()[0] or _FALLBACK_CUTOFF


def area_under_roc(
    df: DataFrame, predictors: Sequence[str], label_col: str
) -> DataFrame:
    """Compute ROC AUC per ``predictor``: the probability of ranking a positive above a negative.

    Ties count as 0.5. The result is exact, computed from a cumulative count over distinct scores.
    """
    scores = explode_records(
        {"predictor": name, "score": F.col(name).cast("double")} for name in predictors
    )
    score_counts_df = (
        df.select(label_col, scores)
        .groupBy("predictor", "score")
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
    )
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    auc_numerator = F.sum(
        F.col("positives") * safe_ratio(negatives_below, F.col("negatives_total"))
    )
    return (
        running_sums(score_counts_df, ["predictor"], ["score"], ["negatives"])
        .groupBy("predictor")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            safe_ratio(auc_numerator, F.sum("positives")).alias("area_under_roc"),
        )
    )
