"""Read-only reports over the lakehouse tables published by the daily jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.jobs import quarantine, tables
from tillhouse.jobs.quarantine import Quarantine
from tillhouse.ml import evaluation
from tillhouse.operators import checks
from tillhouse.plans import demand, kpis, quality, reports, stock
from tillhouse.storage.lakehouse import Lakehouse


def monthly_revenue(lake: Lakehouse) -> DataFrame:
    """Return revenue by month, macro-region and product category."""
    dimensions = map(lake.read, (tables.CALENDAR, tables.REGIONS, tables.PRODUCTS))
    return reports.compute_monthly_revenue(lake.read(tables.SALES_FACT), *dimensions)


def rain_effect(lake: Lakehouse) -> DataFrame:
    """Compare daily revenue on rainy and dry days."""
    return reports.compute_rain_effect(
        lake.read(tables.SALES_FACT), lake.read(tables.PRODUCTS)
    )


def customer_reach(lake: Lakehouse) -> DataFrame:
    """Estimate distinct customers over 7 and 30 days."""
    return kpis.compute_customer_reach(lake.read(tables.SALES_FACT))


def region_ranking(lake: Lakehouse) -> DataFrame:
    """Rank regions by vendor-reported revenue."""
    return reports.rank_regions_by_revenue(lake.read(tables.VENDOR_REPORTS))


def naive_forecasts(lake: Lakehouse) -> DataFrame:
    """Return naive forecast errors as a baseline for the revenue model."""
    features = demand.build_revenue_features(lake.read(tables.DAILY_KPIS))
    return evaluation.evaluate_baselines(
        features,
        ["regiao"],
        demand.REVENUE_COL,
        [*demand.REVENUE_LAGS, *demand.MOVING_AVERAGES],
    )


def load_audit(lake: Lakehouse) -> DataFrame:
    """Return the row count, file count, and first and last load times of each bronze feed."""
    feeds = (
        tables.RAW_SALES,
        tables.RAW_WEATHER,
        tables.RAW_VENDOR_REPORTS,
        tables.RAW_STOCK,
        tables.STOCK_LINES,
    )
    existing_tables = [table for table in map(lake.table, feeds) if table.exists()]
    if not existing_tables:
        raise LookupError(f"nothing has been loaded under {lake.root}")
    return checks.union_with_labels(
        "tabela",
        {table.name: checks.summarise_load(table.read()) for table in existing_tables},
    )


def rejection_reasons(lake: Lakehouse) -> DataFrame:
    """Return the rejection reasons of quarantined orders, most frequent first."""
    return quality.rank_rejection_reasons(Quarantine(lake, quarantine.SALES).read())


def region_spellings(lake: Lakehouse) -> DataFrame:
    """Show how each region spelling in the raw sales is standardised."""
    return quality.profile_region_spellings(lake.read(tables.RAW_SALES))


def unreadable_values(lake: Lakehouse) -> DataFrame:
    """Count missing and malformed values per field in the raw sales."""
    return quality.count_missing_and_malformed(lake.read(tables.RAW_SALES))


def weather_gaps(lake: Lakehouse) -> DataFrame:
    """Revenue that waits for missing or invalid weather."""
    sales_quarantine, weather_quarantine = (
        Quarantine(lake, entity)
        for entity in (quarantine.SALES_WITHOUT_WEATHER, quarantine.WEATHER)
    )
    return quality.summarise_weather_gaps(
        sales_quarantine.read(), weather_quarantine.read()
    )


def latest_windows(lake: Lakehouse) -> DataFrame:
    """Return the 20 most recent five-minute window totals from the stock files."""
    return stock.get_latest_windows(lake.read(tables.STOCK_LINE_WINDOWS), 20)


def late_events(lake: Lakehouse) -> DataFrame:
    """Count late events dropped from the windowed aggregation of the stock files."""
    return stock.count_dropped_late_events(
        lake.read(tables.STOCK_LINE_WINDOWS),
        stock.cast_events(lake.read(tables.STOCK_LINES)),
    )


def stock_balance(lake: Lakehouse) -> DataFrame:
    """Return the running stock balance per product and region."""
    return stock.compute_running_balance(_stock_events(lake))


def stock_delays(lake: Lakehouse) -> DataFrame:
    """Return hourly quantiles of stock event arrival delay."""
    return stock.compute_delay_quantiles(_stock_events(lake))


def outflow_against_sales(lake: Lakehouse) -> DataFrame:
    """Compare stock outflow with units sold."""
    return stock.compare_outflow_to_sales(_stock_events(lake), lake.read(tables.SALES))


def _stock_events(lake: Lakehouse) -> DataFrame:
    """Read the events from ingested stock files, unioned with the imported history if it exists."""
    history = [tables.RAW_STOCK] if lake.table(tables.RAW_STOCK).exists() else []
    return checks.union_by_name(
        stock.cast_events(lake.read(spec)) for spec in (tables.STOCK_LINES, *history)
    )


REPORTS = {
    "monthly-revenue": monthly_revenue,
    "rain-effect": rain_effect,
    "customer-reach": customer_reach,
    "region-ranking": region_ranking,
    "naive-forecasts": naive_forecasts,
    "load-audit": load_audit,
    "rejection-reasons": rejection_reasons,
    "region-spellings": region_spellings,
    "unreadable-values": unreadable_values,
    "weather-gaps": weather_gaps,
    "latest-windows": latest_windows,
    "late-events": late_events,
    "stock-balance": stock_balance,
    "stock-delays": stock_delays,
    "outflow-against-sales": outflow_against_sales,
}
