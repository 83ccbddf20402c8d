"""Features for forecasting revenue per region and units per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_attributes
from tillhouse.operators.series import fill_missing_days, with_lag_features
from tillhouse.plans.regions import DAY_AND_REGION, REGIONS
from tillhouse.storage.scratch import materialize

REVENUE_COL = "receita_dia"
# Target leakage: these multiply to give the label and are unknown until the day ends.
SAME_DAY_FEATURES = ("total_pedidos", "ticket_medio")
CALENDAR_FEATURES = ("num_dia_semana", "fim_de_semana", "mes")
REVENUE_LAGS = {"receita_d1": 1, "receita_d7": 7}
MOVING_AVERAGES = {"media_movel_7": 7}
# One-hot encoding; the alphabetically first region is dropped as the all-zeros reference category.
REGION_INDICATORS = {
    f"regiao_{region.lower()}": region for region in sorted(REGIONS)[1:]
}

FORECAST_FEATURES = (
    *CALENDAR_FEATURES,
    *REVENUE_LAGS,
    *MOVING_AVERAGES,
    *REGION_INDICATORS,
)
ALL_FEATURES = (*SAME_DAY_FEATURES, *FORECAST_FEATURES)

UNITS_COL = "unidades"
UNIT_LAGS = {"unidades_d1": 1, "unidades_d7": 7}


def build_revenue_features(daily_kpis_df: DataFrame) -> DataFrame:
    """Return daily revenue per region with calendar features, lags and a moving average.

    Lags count only days on which the region had sales, and its first seven such days are dropped.
    """
    daily_df = with_calendar_features(
        daily_kpis_df.select(*DAY_AND_REGION, REVENUE_COL, *SAME_DAY_FEATURES)
    )
    return with_lag_features(
        daily_df, ["regiao"], "data", REVENUE_COL, REVENUE_LAGS, MOVING_AVERAGES
    )


def build_product_features(orders_df: DataFrame) -> DataFrame:
    """Build features from each product's daily units, zero-filled from its first sale to the last sale of any product."""
    daily_units_df = materialize(
        orders_df.filter(F.col("produto_id").isNotNull())
        .groupBy("produto_id", F.col("data_venda").alias("data"))
        .agg(F.sum("quantidade").alias(UNITS_COL))
    )
    filled_df = fill_missing_days(
        daily_units_df,
        ["produto_id"],
        "data",
        UNITS_COL,
        last_day=daily_units_df.agg(F.max("data")).scalar(),
    )
    features_df = with_lag_features(
        filled_df, ["produto_id"], "data", UNITS_COL, UNIT_LAGS, MOVING_AVERAGES
    )
    return with_calendar_features(features_df).drop("fim_de_semana")


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add calendar features, derived from the date to avoid a join with the date dimension."""
    attributes = calendar_attributes(F.col("data"))
    return df.withColumns({name: attributes[name] for name in CALENDAR_FEATURES})


def with_region_indicators(df: DataFrame) -> DataFrame:
    """One-hot encode the region. The categories are fixed, so training and scoring use the same encoding."""
    return df.withColumns(
        {
            name: (F.col("regiao") == region).cast("int")
            for name, region in REGION_INDICATORS.items()
        }
    )
