"""Time-based train/test splits and forecast error metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREDICTION_COL = "previsao"
SUBSET = "conjunto"
TRAINING = "treino"
TEST = "teste"


def get_cutoff_date(df: DataFrame, days: int) -> date | None:
    """Return the date ``days`` days before the latest ``data`` value, or None if the input is empty."""
    (max_date,) = df.agg(F.max("data")).first()
    return max_date and max_date - timedelta(days=days)


def is_on_or_before(cutoff: date | None) -> Column:
    """Build the predicate ``data <= cutoff``. If the cutoff is None, neither it nor its negation matches any row."""
    return F.col("data") <= F.lit(cutoff).cast("date")


def split_by_time(df: DataFrame, held_out_days: int) -> DataFrame:
    """Label rows in the last ``held_out_days`` days as 'teste' and the rest as 'treino', avoiding temporal leakage."""
    return df.withColumn(
        SUBSET,
        F.when(is_on_or_before(get_cutoff_date(df, held_out_days)), TRAINING).otherwise(
            TEST
        ),
    )


def error_metrics(actual_col: str, forecast_col: str = PREDICTION_COL) -> list[Column]:
    """Build aggregates for mean absolute error (``mae``) and mean absolute percentage error (``mape``, as a fraction)."""
    actual = F.col(actual_col).cast("double")
    abs_error = F.abs(F.col(forecast_col).cast("double") - actual)
    return [
        F.avg(abs_error).alias("mae"),
        F.avg(F.try_divide(abs_error, F.abs(actual))).alias("mape"),
    ]


def evaluate_baselines(
    df: DataFrame, keys: Sequence[str], actual_col: str, baseline_cols: Sequence[str]
) -> DataFrame:
    """Compute error metrics per key, using each of ``baseline_cols`` as the forecast."""
    baselines_df = df.unpivot(
        [*keys, actual_col], list(baseline_cols), "metodo", PREDICTION_COL
    )
    return baselines_df.groupBy(*keys, "metodo").agg(
        F.count("*").alias("dias"), *error_metrics(actual_col)
    )
