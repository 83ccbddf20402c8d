"""Store events from Kafka (stock counts, refills and sales) and the stock levels derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import total
from tillhouse.operators.dedup import first_per_key
from tillhouse.plans.decoding import KAFKA_POSITION_COLUMNS
from tillhouse.plans.stock import WINDOWS

EVENT_KEY = ("evento_id",)
EVENT_COLUMNS = (
    *EVENT_KEY,
    "evento_ts",
    "loja_id",
    "produto_id",
    "quantidade",
    "tipo_evento",
    *KAFKA_POSITION_COLUMNS,
)
STOCK_LEVEL_KEY = ("loja_id", "produto_id")
# The micro-batch that wrote an event, or the last one applied to a stock level. Batch names sort chronologically.
BATCH_COLUMN = "lote"
LEVEL_SCHEMA = (
    "loja_id string, produto_id bigint, nivel bigint, contagem_ts timestamp_ltz, ultimo_ts timestamp_ltz, "
    f"eventos bigint, contagem_id string, {BATCH_COLUMN} string"
)

_COUNT = "contagem"
_REFILL = "reposicao"
_SALE = "venda"


def deduplicate_events(decoded: DataFrame) -> DataFrame:
    """Keep the first record the broker received for each event. Records without an id or timestamp are dropped."""
    valid_events = decoded.select(*EVENT_COLUMNS).dropna(
        subset=["evento_id", "evento_ts"]
    )
    return first_per_key(valid_events, EVENT_KEY, KAFKA_POSITION_COLUMNS)


def aggregate_by_window(events: DataFrame) -> DataFrame:
    """Compute units refilled and sold, and the number of stock counts and of all events, per window and store."""
    measures = [
        *[
            total("quantidade", where=_is_event_type(event_type)).alias(event_type)
            for event_type in (_REFILL, _SALE)
        ],
        F.count_if(_is_event_type(_COUNT)).alias("contagens"),
        F.count("*").alias("eventos"),
    ]
    return WINDOWS.totals(events, "evento_ts", ["loja_id"], measures)


def filter_stock_level_events(events: DataFrame) -> DataFrame:
    """Keep the stock counts, refills and sales that have a store, product and quantity."""
    return events.filter(F.col("tipo_evento").isin(_COUNT, _REFILL, _SALE)).dropna(
        subset=[*STOCK_LEVEL_KEY, "quantidade"]
    )


def get_unapplied_events(events: DataFrame, levels: DataFrame) -> DataFrame:
    """Return the events not yet applied to their stock level, with that level in the ``former`` struct."""
    joined = events.join(
        levels.select(*STOCK_LEVEL_KEY, F.struct("*").alias("former")),
        list(STOCK_LEVEL_KEY),
        "left",
    )
    return joined.filter(
        F.col("former").isNull()
        | (F.col(BATCH_COLUMN) > F.col(f"former.{BATCH_COLUMN}"))
    )


def summarize_stock_changes(new_events: DataFrame) -> DataFrame:
    """Summarise the output of :func:`get_unapplied_events` per store and product.

    ``last_count`` holds the latest stock count's timestamp and id, and the baseline level that movements add to.
    ``late`` is true if that count is new and its timestamp is at or before that of an already applied event.
    """
    counts = new_events.groupBy(*STOCK_LEVEL_KEY, "former").agg(
        F.max(
            F.when(
                _is_event_type(_COUNT),
                _level_snapshot("evento_ts", "evento_id", F.col("quantidade")),
            )
        ).alias("new_count")
    )
    # Without a prior count the timestamp is null, so the previous level (or initial zero) sorts before every event.
    previous_snapshot = _level_snapshot(
        "former.contagem_ts", "former.contagem_id", F.coalesce("former.nivel", F.lit(0))
    )
    is_late = (F.col("new_count") > previous_snapshot) & (
        F.col("new_count.evento_ts") <= F.col("former.ultimo_ts")
    )
    return counts.select(
        *STOCK_LEVEL_KEY,
        "former",
        F.greatest("new_count", previous_snapshot).alias("last_count"),
        is_late.alias("late"),
    )


def compute_updated_levels(
    new_events: DataFrame, changes: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute the new level for each key from :func:`summarize_stock_changes`: its last count plus later movements.

    Only a late count requires replaying already applied movements, so ``history`` is read only for those keys,
    starting from the earliest late count.
    """
    late_keys = changes.filter("late").select(*STOCK_LEVEL_KEY, "former")
    movements = new_events.select(
        *STOCK_LEVEL_KEY,
        "evento_ts",
        "evento_id",
        _signed_quantity().alias("units"),
        BATCH_COLUMN,
    )
    if (
        replay_start_micros := changes.filter("late")
        .agg(F.unix_micros(F.min("last_count.evento_ts")))
        .first()[0]
    ) is not None:
        recent_events = history.filter(
            F.col("evento_ts") >= F.timestamp_micros(F.lit(replay_start_micros))
        ).join(late_keys, list(STOCK_LEVEL_KEY))
        applied_events = recent_events.filter(
            F.col(BATCH_COLUMN) <= F.col(f"former.{BATCH_COLUMN}")
        )
        movements = movements.union(
            applied_events.select(
                *STOCK_LEVEL_KEY,
                "evento_ts",
                "evento_id",
                _signed_quantity(),
                F.lit(None),
            )
        )
    is_after_count = F.struct("evento_ts", "evento_id") > F.struct(
        "last_count.evento_ts", "last_count.evento_id"
    )
    grouped = movements.join(changes, list(STOCK_LEVEL_KEY)).groupBy(
        *STOCK_LEVEL_KEY, "former", "last_count"
    )
    return grouped.agg(
        (F.col("last_count.level") + total("units", where=is_after_count)).alias(
            "nivel"
        ),
        F.col("last_count.evento_ts").alias("contagem_ts"),
        F.greatest("former.ultimo_ts", F.max("evento_ts")).alias("ultimo_ts"),
        (F.coalesce("former.eventos", F.lit(0)) + F.count(BATCH_COLUMN)).alias(
            "eventos"
        ),
        F.col("last_count.evento_id").alias("contagem_id"),
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
    ).drop("former", "last_count")


def _level_snapshot(timestamp_col: str, event_id_col: str, level: Column) -> Column:
    """Build a stock level struct that sorts by event timestamp, then event id."""
    sort_fields = F.col(timestamp_col).alias("evento_ts"), F.col(event_id_col).alias(
        "evento_id"
    )
    return F.struct(*sort_fields, level.cast("bigint").alias("level"))


def _is_event_type(event_type: str) -> Column:
    return F.col("tipo_evento") == event_type


def _signed_quantity() -> Column:
    quantity = F.col("quantidade").cast("bigint")
    return F.when(_is_event_type(_REFILL), quantity).when(
        _is_event_type(_SALE), -quantity
    )
