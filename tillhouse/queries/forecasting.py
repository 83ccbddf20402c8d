"""Demand features, and training, evaluating and applying the demand models."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import forecast, tables
from tillhouse.ml import evaluation, revenue
from tillhouse.ml.evaluation import PREDICTION_COL
from tillhouse.ml.store import ModelStore
from tillhouse.plans import demand
from tillhouse.plans.regions import DAY_AND_REGION
from tillhouse.queries.replay import (
    FEEDS_END,
    round_trip_table,
    build_sales_chain,
    valid_orders,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize


def demand_features(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Build the feature table: daily revenue per region with calendar fields, lags and a moving average."""
    return round_trip_table(
        tables.DEMAND_FEATURES,
        demand.build_revenue_features(
            build_sales_chain(spark, folder, today).daily_kpis
        ),
    )


def demand_training_matrix(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Build the model input: features with region indicators and a time-based train/test split."""
    encoded = demand.with_region_indicators(demand_features(spark, folder, today))
    return evaluation.split_by_time(encoded, forecast.HOLDOUT_DAYS)


def demand_baseline_errors(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Compute revenue forecast errors per region for the 1-day lag, 7-day lag and moving average baselines."""
    features = demand.build_revenue_features(
        build_sales_chain(spark, folder, today).daily_kpis
    )
    return evaluation.evaluate_baselines(
        features,
        ["regiao"],
        demand.REVENUE_COL,
        [*demand.REVENUE_LAGS, *demand.MOVING_AVERAGES],
    )


def demand_model_train(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Train and register the revenue model, and return its two-day holdout predictions with the run's metrics."""
    run = forecast.train(demand_features(spark, folder, today))
    forecast.register(
        ModelStore(Lakehouse.temporary(spark), forecast.REVENUE_MODEL), run
    )
    metric_types = {
        "n_treino": "bigint",
        "n_teste": "bigint",
        "mae": "double",
        "mape": "double",
    }
    metrics = [
        F.lit(run.facts[name]).cast(data_type).alias(name)
        for name, data_type in metric_types.items()
    ]
    return run.predictions.select(
        *DAY_AND_REGION, demand.REVENUE_COL, PREDICTION_COL, *metrics
    )


def demand_model_promote(
    spark: SparkSession,
    folder: str,
    today: date = FEEDS_END,
    first_trained_on: date = date(2026, 5, 31),
    first_version: int = 9,
) -> DataFrame:
    """Train models as of an earlier date and today, promote the latest to champion and list the versions."""
    features = demand_features(spark, folder, today)
    store = ModelStore(
        Lakehouse.temporary(spark), forecast.REVENUE_MODEL, first_version
    )
    snapshots = (
        features.filter(evaluation.is_on_or_before(first_trained_on)),
        features,
    )
    for run in run_concurrently(
        spark, [partial(forecast.train, snapshot) for snapshot in snapshots]
    ):
        forecast.register(store, run)
    forecast.promote_latest_version(store)
    return forecast.version_overview(store)


def demand_forecast_score(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Register and promote the revenue model, load it by its alias and score every day and region."""
    features = demand_features(spark, folder, today)
    lake = Lakehouse.temporary(spark)
    store = ModelStore(lake, forecast.REVENUE_MODEL)
    forecast.register(store, forecast.train(features))
    forecast.promote_latest_version(store)
    forecast.score(lake, store, features)
    return lake.read(tables.DEMAND_FORECAST)


def demand_boosting_curve(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Compute the revenue model's training and test error by number of trees, to tune the ensemble size."""
    features = demand_features(spark, folder, today)
    return revenue.compute_boosting_curve(
        features, forecast.HOLDOUT_DAYS, forecast.DEFAULT_BOOSTING_PARAMS
    )


def demand_model_backtest(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Backtest the last three four-week periods, predicting each with a model trained only on earlier days."""
    return forecast.backtest(
        Lakehouse.temporary(spark), demand_features(spark, folder, today)
    )


def demand_forecast_week(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Forecast each region's revenue for its next seven days, including the lag features used at each step."""
    lake = Lakehouse.temporary(spark)
    forecast.forecast_week(
        lake, materialize(build_sales_chain(spark, folder, today).daily_kpis)
    )
    return lake.read(tables.WEEK_FORECAST)


def product_demand_features(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Compute daily units per product with calendar-day lags; days without sales are filled with zero."""
    return round_trip_table(
        tables.PRODUCT_FEATURES,
        demand.build_product_features(valid_orders(spark, folder, today)),
    )


def product_demand_model(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Train and save one next-day demand model for all products, and return predictions for the last four weeks."""
    lake = Lakehouse.temporary(spark)
    forecast.train_product_model(lake, product_demand_features(spark, folder, today))
    return lake.read(tables.PRODUCT_FORECAST)
