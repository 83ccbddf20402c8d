"""Train, register, promote and apply the demand models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import tables
from tillhouse.ml import revenue, units
from tillhouse.ml.evaluation import (
    PREDICTION_COL,
    SUBSET,
    get_cutoff_date,
    error_metrics,
    split_by_time,
    is_on_or_before,
)
from tillhouse.ml.revenue import Boosting
from tillhouse.ml.store import ModelStore
from tillhouse.plans import demand
from tillhouse.plans.regions import DAY_AND_REGION
from tillhouse.storage.lakehouse import Lakehouse

REVENUE_MODEL = "modelo_demanda"
UNITS_MODEL = "modelo_produto"
CHAMPION_ALIAS = "campeao"
HOLDOUT_DAYS = 2
DEFAULT_BOOSTING_PARAMS = Boosting()


@dataclass(frozen=True)
class TrainingRun:
    """A revenue model, its holdout predictions, and the parameters and metrics to log with it.

    If the training set is empty, the model is None and there are no predictions.
    """

    model: PipelineModel | None
    predictions: DataFrame
    facts: dict[str, Any]


def publish_features(lake: Lakehouse) -> DataFrame:
    """Rebuild the revenue feature table from the stored daily KPIs and return it."""
    lake.table(tables.DEMAND_FEATURES).replace(
        demand.build_revenue_features(lake.read(tables.DAILY_KPIS))
    )
    return lake.read(tables.DEMAND_FEATURES)


def publish_product_features(lake: Lakehouse) -> DataFrame:
    """Rebuild the product feature table from the stored clean sales and return it."""
    lake.table(tables.PRODUCT_FEATURES).replace(
        demand.build_product_features(lake.read(tables.SALES))
    )
    return lake.read(tables.PRODUCT_FEATURES)


def train(
    features: DataFrame,
    columns: Sequence[str] = demand.ALL_FEATURES,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> TrainingRun:
    """Train the revenue model, holding out the last two days for evaluation.

    The default features include same-day orders and ticket size, so that model is explanatory
    rather than a forecast. ``demand.FORECAST_FEATURES`` excludes them.
    """
    cutoff = get_cutoff_date(features, HOLDOUT_DAYS)
    trained = revenue.fit(features.filter(is_on_or_before(cutoff)), columns, boosting)
    predictions = revenue.predict(
        trained.model, features.filter(~is_on_or_before(cutoff))
    )
    metrics = (
        predictions.agg(
            F.count("*").alias("n_teste"), *error_metrics(demand.REVENUE_COL)
        )
        .first()
        .asDict()
    )
    metadata = {
        "parameters": asdict(boosting),
        "features": list(columns),
        "corte": cutoff,
        "n_treino": trained.rows,
    }
    return TrainingRun(trained.model, predictions, metadata | metrics)


def register(store: ModelStore, run: TrainingRun) -> int | None:
    """Save the run's model as a new version and return the version number, or None if the run has no model."""
    return None if run.model is None else store.save(run.model, run.facts)


def promote_latest_version(store: ModelStore) -> int | None:
    """Point the champion alias at the highest version number, regardless of its error, and return that version."""
    latest_version = max(store.versions(), default=None)
    if latest_version is not None:
        store.point(CHAMPION_ALIAS, latest_version)
    return latest_version


def version_overview(store: ModelStore) -> DataFrame:
    """List each model version with its cutoff date, train and test sizes, holdout error and champion flag."""
    versions = store.records(
        "versao int, corte date, n_treino bigint, n_teste bigint, mae double"
    )
    return versions.withColumn(
        "campeao", F.col("versao").eqNullSafe(store.resolve(CHAMPION_ALIAS))
    )


def score(lake: Lakehouse, store: ModelStore, features: DataFrame) -> int:
    """Score all feature rows with the champion and overwrite the forecast table. It is empty without a champion."""
    version = store.resolve(CHAMPION_ALIAS)
    model = None if version is None else store.load(version)
    scored = revenue.predict(model, split_by_time(features, HOLDOUT_DAYS))
    return lake.table(tables.DEMAND_FORECAST).replace(
        scored.select(
            *DAY_AND_REGION,
            demand.REVENUE_COL,
            SUBSET,
            F.lit(version).cast("int").alias("versao"),
            PREDICTION_COL,
        )
    )


def retrain(lake: Lakehouse, boosting: Boosting = DEFAULT_BOOSTING_PARAMS) -> DataFrame:
    """Publish features from the stored daily KPIs, then train, register, promote and score. Return all versions."""
    features = publish_features(lake)
    store = ModelStore(lake, REVENUE_MODEL)
    register(store, train(features, boosting=boosting))
    promote_latest_version(store)
    score(lake, store, features)
    return version_overview(store)


def backtest(
    lake: Lakehouse,
    features: DataFrame,
    periods: int = 3,
    period_days: int = 28,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Backtest the revenue model over rolling periods, store each period's errors and return the predictions."""
    predictions = revenue.backtest(features, periods, period_days, boosting)
    period_metrics = predictions.groupBy("corte", "n_treino").agg(
        F.count("*").alias("n_teste"), *error_metrics(demand.REVENUE_COL)
    )
    lake.table(tables.BACKTEST_ERRORS).replace(period_metrics)
    return predictions


def forecast_week(
    lake: Lakehouse,
    daily_kpis: DataFrame,
    horizon_days: int = 7,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> int:
    """Train on the full history and overwrite the weekly forecast with the next ``horizon_days`` days per region."""
    model = revenue.fit(
        demand.build_revenue_features(daily_kpis), demand.FORECAST_FEATURES, boosting
    ).model
    return lake.table(tables.WEEK_FORECAST).replace(
        revenue.forecast_ahead(model, daily_kpis, horizon_days)
    )


def train_product_model(
    lake: Lakehouse, features: DataFrame, holdout_days: int = 28
) -> int | None:
    """Train the units model, store its holdout predictions, and save it as a new version."""
    cutoff = get_cutoff_date(features, holdout_days)
    model = units.fit(features.filter(is_on_or_before(cutoff)))
    predictions = units.predict(model, features.filter(~is_on_or_before(cutoff)))
    table = lake.table(tables.PRODUCT_FORECAST)
    holdout_count = table.replace(
        predictions.select(
            "produto_id", "data", demand.UNITS_COL, "unidades_d1", PREDICTION_COL
        )
    )
    if model is None:
        return None
    (mse,) = (
        table.read()
        .agg(F.avg((F.col(PREDICTION_COL) - F.col(demand.UNITS_COL)) ** 2))
        .first()
    )
    return ModelStore(lake, UNITS_MODEL).save(
        model, {"corte": cutoff, "n_teste": holdout_count, "mse": mse}
    )
