"""Tumbling event-time windows for both streaming and batch DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_interval, period_end, period_start


@dataclass(frozen=True)
class TumblingWindow:
    """UTC-aligned windows of a fixed ``length``, with a watermark delay of ``lateness`` for late events."""

    length: timedelta
    lateness: timedelta

    def totals(
        self,
        events_df: DataFrame,
        time_column: str,
        keys: Sequence[str],
        measures: Sequence[Column],
    ) -> DataFrame:
        """Aggregate by window and keys, ignoring events with a null event time.

        Batch input returns all windows. Streaming input emits each window once, when the maximum event time
        has passed the window end by ``lateness``, and drops events for that window in later micro-batches.
        """
        # Spark's watermark starts at the Unix epoch. Clamp earlier times (from clock resets) so they don't count as late.
        event_time = F.col(time_column)
        epoch = F.timestamp_seconds(F.lit(0))
        clamped_df = events_df.withColumn(
            "_clock", F.when(event_time < epoch, epoch).otherwise(event_time)
        )
        if events_df.isStreaming:
            clamped_df = clamped_df.withWatermark(
                "_clock", format_interval(self.lateness)
            )
        window_start = period_start(event_time, self.length).alias("janela_inicio")
        aggregated_df = clamped_df.groupBy(
            F.window("_clock", format_interval(self.length)), window_start, *keys
        ).agg(*measures)
        window_end = period_end(F.col("janela_inicio"), self.length).alias("janela_fim")
        return aggregated_df.select(
            "janela_inicio", window_end, *aggregated_df.columns[2:]
        )
