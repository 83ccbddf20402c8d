"""Queries that run each corpus operator with its production parameters on the full tables in a folder."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    embeddings,
    extraction,
    jaccard,
    mixing,
    passages,
    repeats,
    sharding,
    toxicity,
    warc,
)
from tillhouse.llm.frames import read_table, stored, text_bytes
from tillhouse.llm.spans import total_span_length
from tillhouse.storage.scratch import create_scratch_folder

NUM_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and summarize each record read back through the index.

    A revisit record takes its payload size and digest from the response record it refers to.
    """
    archive_dir = create_scratch_folder(spark)
    streams = warc.write_archives(
        read_table(spark, folder, "pages"), f"{archive_dir}/streams", datetime.now(UTC)
    )
    seekable_dir = f"{archive_dir}/seekable"
    if (
        corrupt_archive := warc.normalise_archives(streams, seekable_dir)
        .filter(F.col("damage").isNotNull())
        .first()
    ):
        raise OSError(f"{corrupt_archive.source}: {corrupt_archive.damage}")
    records = stored(
        warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir).select(
            "page_id",
            "record_type",
            F.coalesce("refers_to_record", "record_id").alias("holder"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    responses = records.filter("record_type = 'response'")
    payloads = responses.select(
        "holder", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    referenced_payloads = stored(
        payloads.join(
            revisits.select("holder").distinct(), "holder", "left_semi"
        ).distinct()
    )
    resolved = responses.unionByName(
        revisits.join(referenced_payloads, "holder", "left"), allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of at least 50 words that also appear in an earlier document, allowing for edits."""
    return passages.remove_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (F.size("shared") > 0).alias("has_repeat"),
        total_span_length("shared").alias("n_shared"),
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        "source_ids",
        "text",
    )


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the quarter of documents whose labels are excluded from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def get_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label. Use held-out rows to evaluate the model."""
    score = get_toxicity_model(spark, folder).score().alias("score")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.REJECT_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard.cluster_near_duplicates(read_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, returning each one's position, stored size and checksum."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.assign_shards(stored(docs), NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster, using a cosine similarity threshold of 0.9."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact repeats of at least 400 bytes; return each document's removal counts and a digest of the rest."""
    return repeats.remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words to take from each document for a corpus-sized data mix, capped at three epochs."""
    docs = read_table(spark, folder, "documents")
    sizes = stored(
        docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    )
    plan = mixing.plan_mix(sizes, F.col("size"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extraction.extract_main_text(read_table(spark, folder, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
