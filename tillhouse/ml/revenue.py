"""The revenue model: gradient-boosted regression trees over daily revenue per region."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.ml.evaluation import PREDICTION_COL, get_cutoff_date, is_on_or_before
from tillhouse.operators.checks import union_by_name
from tillhouse.plans import demand
from tillhouse.plans.regions import DAY_AND_REGION
from tillhouse.session import run_concurrently
from tillhouse.sources.literals import create_local_dataframe
from tillhouse.storage.scratch import checkpoint_rows

_LABEL_COL = "label"
_ROWS_PER_TASK = 200_000
_CURVE_SCHEMA = "arvores int, n_treino bigint, n_teste bigint, rmse_treino double, rmse_teste double, melhor boolean"


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted trees, which minimise squared error."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class FitResult:
    """A trained model (None if the training set was empty) and its training row count."""

    model: PipelineModel | None
    rows: int


def fit(
    features: DataFrame, feature_cols: Sequence[str], params: Boosting
) -> FitResult:
    """Train a daily revenue model on the given feature columns."""
    row_count = features.count()
    if row_count == 0:
        return FitResult(None, 0)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    gbt = GBTRegressor(
        labelCol=_LABEL_COL,
        predictionCol=PREDICTION_COL,
        lossType="squared",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate,
        seed=params.seed,
    )
    # Each level of each tree runs a job that sends the input's lineage to every partition,
    # so checkpoint to truncate the lineage and scale the partition count with the row count.
    train_df = _with_indicators_and_label(features).repartition(
        math.ceil(row_count / _ROWS_PER_TASK), *DAY_AND_REGION
    )
    vectors_df = assembler.transform(
        train_df.sortWithinPartitions(*DAY_AND_REGION)
    ).select(_LABEL_COL, "features")
    return FitResult(
        PipelineModel([assembler, gbt.fit(checkpoint_rows(vectors_df))]), row_count
    )


def predict(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add the ``previsao`` prediction column. Return an empty DataFrame if the model is None."""
    if model is None:
        return features.limit(0).withColumn(PREDICTION_COL, F.lit(None).cast("double"))
    return model.transform(demand.with_region_indicators(features)).select(
        *features.columns, PREDICTION_COL
    )


def compute_boosting_curve(
    features: DataFrame, held_out_days: int, params: Boosting
) -> DataFrame:
    """Compute train and test RMSE for each tree count, from zero (predicting the training mean) to the full ensemble."""
    spark = features.sparkSession
    is_training = is_on_or_before(get_cutoff_date(features, held_out_days))
    train_df = features.filter(is_training)
    test_df = features.filter(~is_training)
    model = fit(train_df, demand.ALL_FEATURES, params).model
    if model is None:
        return create_local_dataframe(spark, [], _CURVE_SCHEMA)
    assembler, gbt = model.stages
    (train_mean,) = _with_indicators_and_label(train_df).agg(F.avg(_LABEL_COL)).first()

    def evaluate_split(df: DataFrame) -> tuple[int, list[float]]:
        vectors_df = assembler.transform(_with_indicators_and_label(df))
        row_count, baseline_mse = vectors_df.agg(
            F.count("*"), F.avg((F.col(_LABEL_COL) - train_mean) ** 2)
        ).first()
        return row_count, [
            math.sqrt(mse)
            for mse in (baseline_mse, *gbt.evaluateEachIteration(vectors_df, "squared"))
        ]

    (train_count, train_errors), (test_count, test_errors) = evaluate_split(
        train_df
    ), evaluate_split(test_df)
    best_num_trees = test_errors.index(min(test_errors))
    curve = [
        (num_trees, train_count, test_count, *errors, num_trees == best_num_trees)
        for num_trees, errors in enumerate(zip(train_errors, test_errors))
    ]
    return create_local_dataframe(spark, curve, _CURVE_SCHEMA)


def backtest(
    features: DataFrame, periods: int, period_days: int, params: Boosting
) -> DataFrame:
    """Run an expanding-window backtest over the last ``periods`` periods, excluding same-day features.

    ``corte`` is a period's last training date and ``n_treino`` its training row count. Models are trained concurrently.
    """
    first_cutoff = get_cutoff_date(features, periods * period_days)

    def predict_period(index: int) -> DataFrame:
        cutoff, end = (
            first_cutoff and first_cutoff + timedelta(days=period_days * n)
            for n in (index, index + 1)
        )
        fit_result = fit(
            features.filter(is_on_or_before(cutoff)), demand.FORECAST_FEATURES, params
        )
        return predict(
            fit_result.model,
            features.filter(~is_on_or_before(cutoff) & is_on_or_before(end)),
        ).select(
            "data",
            "regiao",
            F.lit(cutoff).cast("date").alias("corte"),
            F.lit(fit_result.rows).cast("bigint").alias("n_treino"),
            demand.REVENUE_COL,
            PREDICTION_COL,
        )

    return union_by_name(
        run_concurrently(
            features.sparkSession,
            [partial(predict_period, index) for index in range(periods)],
        )
    )


def forecast_ahead(
    model: PipelineModel | None, daily_kpis: DataFrame, horizon_days: int
) -> DataFrame:
    """Forecast recursively from each region's last date, feeding each prediction into the next day's lag features.

    The model must use only features known in advance. Regions with too little history to have feature
    rows are excluded. Each region is a single row with an array column that every step appends to, so
    all steps form one query plan with no shuffle or action between them.
    """
    lookback_days = max(
        [*demand.REVENUE_LAGS.values(), *demand.MOVING_AVERAGES.values()]
    )
    state_df = _get_recent_series(daily_kpis, lookback_days).withColumn(
        "steps", F.array()
    )
    history_features = {
        name: F.element_at("series", -lag) for name, lag in demand.REVENUE_LAGS.items()
    } | {
        name: F.aggregate(
            F.slice("series", -length, length), F.lit(0.0), lambda acc, x: acc + x
        )
        / length
        for name, length in demand.MOVING_AVERAGES.items()
    }
    forecast = F.greatest(PREDICTION_COL, F.lit(0.0))
    for step in range(1, horizon_days + 1):
        next_day_df = state_df.withColumns(
            {"data": F.date_add("last_day", step), **history_features}
        )
        scored_df = predict(model, demand.with_calendar_features(next_day_df))
        step_result = F.struct(
            F.lit(step).alias("passo"),
            "data",
            *history_features,
            forecast.alias(PREDICTION_COL),
        )
        state_df = scored_df.select(
            "regiao",
            "last_day",
            F.concat("series", F.array(forecast)).alias("series"),
            F.concat("steps", F.array(step_result)).alias("steps"),
        )
    return state_df.select("regiao", F.inline_outer("steps"))


def _get_recent_series(daily_kpis: DataFrame, lookback_days: int) -> DataFrame:
    """Return each region's last date and last ``lookback_days`` + 1 revenues in date order, dropping regions with fewer."""
    recency_rank = F.row_number().over(
        Window.partitionBy("regiao").orderBy(F.desc("data"))
    )
    recent_df = daily_kpis.withColumn("age", recency_rank).filter(
        F.col("age") <= lookback_days + 1
    )
    sorted_series = F.sort_array(
        F.collect_list(
            F.struct("data", F.col(demand.REVENUE_COL).cast("double").alias("value"))
        )
    )
    regions_df = recent_df.groupBy("regiao").agg(
        F.max("data").alias("last_day"), sorted_series["value"].alias("series")
    )
    return regions_df.filter(F.array_size("series") > lookback_days)


def _with_indicators_and_label(features: DataFrame) -> DataFrame:
    return demand.with_region_indicators(features).withColumn(
        _LABEL_COL, F.col(demand.REVENUE_COL).cast("double")
    )
