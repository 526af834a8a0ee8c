"""Simple linear regression in a single aggregation, over a whole table or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop, when

from starboard.functions.numbers import zero_if_negligible


def fit_least_squares(
    df: DataFrame, feature_col: str, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Regress ``label_col`` on ``feature_col``, ignoring rows where either is missing.

    Returns ``group_cols``, ``n``, ``mean_feature``, ``slope``, ``intercept`` and ``mse``. A
    constant feature gives a slope of 0 and the mean label as the intercept.
    """
    x = col(feature_col).cast("double")
    y = col(label_col).cast("double")
    covariance = covar_pop(x, y)
    slope = when(F.min(x) == F.max(x), 0.0).otherwise(
        try_divide(covariance, covar_pop(x, x))
    )
    return (
        df.dropna(subset=sorted({feature_col, label_col}))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            avg(x).alias("mean_feature"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            zero_if_negligible(var_pop(y) - slope * covariance).alias("mse"),
        )
    )
