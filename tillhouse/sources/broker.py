"""Kafka message logs: records with ``kafka_partition``, ``kafka_offset``, ``kafka_ts`` and ``kafka_value``."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class Subscription:
    """Connection settings for a topic on a Kafka-compatible broker, using TLS and SASL/PLAIN.

    ``start`` only applies to a stream's first run; later runs resume from the checkpoint. Micro-batches read all available
    records: an offset limit would let one partition get ahead of another and change which record is seen first.
    """

    servers: str
    topic: str
    username: str
    password: str = field(repr=False)
    start: Literal["earliest", "latest"] = "earliest"

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        jaas_config = f"{_PLAIN_LOGIN_MODULE} required username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)};"
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": jaas_config,
            "subscribe": self.topic,
            "startingOffsets": self.start,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream. Requires the spark-sql-kafka package on the classpath."""
        # Allow more tasks than Kafka partitions, so that a skewed partition is split across tasks.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return to_log_records(reader.options(**self.options()).load())


def to_log_records(kafka_df: DataFrame) -> DataFrame:
    """Select and rename the Kafka source columns to match the message log schema."""
    column_mapping = {
        "offset": "kafka_offset",
        "partition": "kafka_partition",
        "timestamp": "kafka_ts",
        "value": "kafka_value",
    }
    return kafka_df.select(*column_mapping).withColumnsRenamed(column_mapping)


def get_backlog_end_offsets(log_df: DataFrame, cutoff_ts: datetime) -> DataFrame:
    """Return each Kafka partition's highest offset among records timestamped before ``cutoff_ts``."""
    backlog_df = log_df.filter(F.col("kafka_ts") < cutoff_ts)
    return backlog_df.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("backlog_end")
    )


def filter_after_backlog(log_df: DataFrame, end_offsets_df: DataFrame) -> DataFrame:
    """Keep records after the offsets from :func:`get_backlog_end_offsets`; partitions with no backlog are kept in full."""
    is_new = F.coalesce(F.col("kafka_offset") > F.col("backlog_end"), F.lit(True))
    return (
        log_df.join(end_offsets_df, "kafka_partition", "left")
        .filter(is_new)
        .drop("backlog_end")
    )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
