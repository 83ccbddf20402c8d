"""Regional stock movements: five-minute totals, running balances, sales reconciliation and ingestion delays."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import total
from tillhouse.functions.dates import period_start, utc_day
from tillhouse.functions.parsing import to_instant, to_integer
from tillhouse.operators.checks import union_with_labels, compare_totals
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.gate import is_valid, validate_with_all_reasons
from tillhouse.operators.numbering import top_n
from tillhouse.plans.regions import is_known_region, standard_region
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.windows import TumblingWindow

# Window duration and allowed lateness for stock events.
WINDOWS = TumblingWindow(length=timedelta(minutes=5), lateness=timedelta(minutes=10))
WINDOW_KEY = ("janela_inicio", "produto_id", "regiao")

_DIRECTIONS = ("entrada", "saida")
_OPERATIONS = (*_DIRECTIONS, "contagem", "reposicao", "venda")
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def cast_events(bronze: DataFrame) -> DataFrame:
    """Cast product id and quantity to integers if stored as strings, and derive ``event_ts`` if it is missing."""
    dtypes = dict(bronze.dtypes)
    cast_exprs = {
        name: to_integer(F.col(name), data_type)
        for name, data_type in {"produto_id": "bigint", "quantidade": "int"}.items()
        if dtypes[name] == "string"
    }
    if "event_ts" not in dtypes:
        cast_exprs["event_ts"] = to_instant(F.col("event_time"))
    return bronze.withColumns(cast_exprs)


def validate_and_deduplicate_events(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union typed events of both schemas from the named sources, then validate and deduplicate them.

    Valid events are deduplicated by id, keeping the first to arrive. Invalid events are all kept, as are
    events without an id, whose duplicates can't be detected.
    """
    content_columns = (
        "evento_ts",
        "loja_id",
        "produto_id",
        "regiao",
        "operacao",
        "quantidade",
    )
    unified = union_with_labels("origem", sources).withColumns(
        {
            "regiao": standard_region(),
            "operacao": F.coalesce("tipo_evento", "tipo"),
            "chegada_ts": F.col("ingest_ts"),
        }
    )
    rules = {
        "horario_legivel": F.col("evento_ts").isNotNull(),
        "produto_informado": F.col("produto_id").isNotNull(),
        "quantidade_informada": F.col("quantidade").isNotNull(),
        "operacao_conhecida": F.col("operacao").isin(*_OPERATIONS),
    }
    validated = materialize(
        validate_with_all_reasons(
            unified.select("evento_id", *content_columns, "origem", "chegada_ts"), rules
        )
    )
    is_dedup_candidate = is_valid() & F.col("evento_id").isNotNull()
    deduplicated = first_per_key(
        validated.filter(is_dedup_candidate),
        ["evento_id"],
        ["chegada_ts", "origem", *content_columns],
    )
    return deduplicated.unionByName(validated.filter(~is_dedup_candidate))


def compute_window_totals(stock_events: DataFrame) -> DataFrame:
    """Sum inbound and outbound units and count events per window, product and region.

    Store events have neither region nor direction, so they are counted under a null region and add no units.
    """
    unit_totals = [
        total("quantidade", where=F.col("tipo") == direction).alias(direction)
        for direction in _DIRECTIONS
    ]
    return WINDOWS.totals(
        stock_events,
        "event_ts",
        ["produto_id", "regiao"],
        [*unit_totals, F.count("*").alias("eventos")],
    )


def get_latest_windows(windows: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recent rows of a window table, numbered from 1."""
    latest = top_n(
        windows, [F.desc("janela_inicio"), "produto_id", "regiao"], limit, "posicao"
    )
    return latest.select(
        "posicao", "janela_inicio", "janela_fim", "produto_id", "regiao", *_DIRECTIONS
    )


def count_dropped_late_events(windows: DataFrame, stock_events: DataFrame) -> DataFrame:
    """Count, per closed window, the late events and units that the stream dropped and a rebuild would recover.

    Only windows with missing events are returned.
    """
    measures = ("eventos", *_DIRECTIONS)
    is_closed = (
        F.col("janela_fim")
        <= stock_events.agg(F.max("event_ts") - WINDOWS.lateness).scalar()
    )
    recomputed = (
        compute_window_totals(stock_events)
        .filter(is_closed)
        .select("janela_inicio", *measures)
    )
    negated_published = windows.select(
        "janela_inicio", *[(-F.col(name)).alias(name) for name in measures]
    )
    missing = (
        recomputed.union(negated_published)
        .groupBy("janela_inicio")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    return missing.filter(F.col("eventos") > 0)


def compute_running_balance(stock_events: DataFrame) -> DataFrame:
    """Compute window totals over the full history, with a running balance per product and region.

    The running sum is over time windows, so partition size is bounded by the time span, not the event volume.
    """
    movements = stock_events.filter(F.col("tipo").isin(*_DIRECTIONS)).withColumn(
        "regiao", standard_region()
    )
    keys = ("produto_id", "regiao")
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("janela_inicio")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balance = F.sum(F.col("entrada") - F.col("saida")).over(cumulative_window)
    return compute_window_totals(movements).select(
        *keys, "janela_inicio", *_DIRECTIONS, balance.alias("saldo")
    )


def compare_outflow_to_sales(stock_events: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile stock outflow with units sold per day, region and product, on days with any outflow."""
    keys = ("data", "regiao", "produto_id")
    has_product_id = F.col("produto_id").isNotNull()
    outflows_by_raw_region = (
        stock_events.filter((F.col("tipo") == "saida") & has_product_id)
        .groupBy(utc_day(F.col("event_ts")).alias("data"), "regiao", "produto_id")
        .agg(total("quantidade").alias("saida"))
    )
    outflows = materialize(
        outflows_by_raw_region.withColumn("regiao", standard_region()).filter(
            F.col("data").isNotNull() & is_known_region()
        )
    )
    units_sold = orders.filter(has_product_id).select(
        F.col("data_venda").alias("data"),
        "regiao",
        "produto_id",
        F.col("quantidade").alias("vendidas"),
    )
    # Safe to broadcast: there is at most one row per calendar day.
    sales_on_outflow_days = units_sold.join(
        F.broadcast(outflows.select("data").distinct()), "data", "left_semi"
    )
    return compare_totals([outflows, sales_on_outflow_days], keys).withColumn(
        "diferenca", F.col("saida") - F.col("vendidas")
    )


def compute_delay_quantiles(stock_events: DataFrame) -> DataFrame:
    """Summarise the delay from event time to ingestion, in seconds, per ingestion hour."""
    delay_seconds = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / 1_000_000
    delays = stock_events.select(
        period_start(F.col("ingest_ts"), timedelta(hours=1)).alias("hora"),
        delay_seconds.alias("delay"),
    )
    percentiles = F.percentile_approx(
        "delay", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    hourly_stats = delays.groupBy("hora").agg(
        F.count("delay").alias("eventos"),
        F.count_if(F.col("delay") > WINDOWS.lateness.total_seconds()).alias(
            "acima_10min"
        ),
        F.max("delay").alias("atraso_max"),
        *[percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)],
    )
    return hourly_stats.filter(F.col("eventos") > 0)
