"""Detect and remove benchmark contamination in training documents using only built-in Spark functions.

The benchmark's word n-grams are hashed and broadcast. Every document n-gram probes that set during
the scan, and hash matches are verified against the text to rule out collisions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter
than the n-gram size yields a single n-gram; an item without words yields none. Null text has no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bloom import with_membership
from tillhouse.llm.frames import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    document_key,
    pack_columns,
    stored,
    unpack_columns,
    unpack_with_text,
)
from tillhouse.llm.spans import merge_spans, spans_or_empty

WINDOW_WORDS = 10
# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return ``n_words``, the contaminated ``spans`` and the matching ``item_ids`` for each (``doc_id``, ``text``) row.

    Spans use 0-based word offsets. Item ids are sorted, distinct strings. An item with a null id still
    matches but isn't listed, and items that share an id count as one. Null and duplicate document ids
    keep their own rows, other columns are ignored, and an empty benchmark matches nothing.
    If the benchmark n-grams exceed ``broadcast_bytes`` in total, only a Bloom filter is broadcast and
    candidates are verified with a shuffle join. The result is the same.
    """
    scanned = stored(_scan(docs, benchmark, ngram_size, broadcast_bytes))
    matches = scanned.filter(F.col("end").isNotNull())
    matched_items = matches.select("doc", F.explode("item_ids").alias("item_id"))
    items_by_doc = matched_items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    word_counts = scanned.filter(F.col("end").isNull()).select("doc", "n_words")
    return word_counts.join(
        merge_spans(matches, "doc").join(items_by_doc, "doc", "left"), "doc", "left"
    ).select(
        "doc.doc_id",
        "n_words",
        spans_or_empty("spans").alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the rows with no benchmark match, with all columns unchanged. Each row is evaluated on its own text."""
    matches = _scan(docs, benchmark, ngram_size, broadcast_bytes).filter(
        F.col("end").isNotNull()
    )
    contaminated = broadcast_if_small(stored(matches.select("doc").distinct()))
    return unpack_columns(
        pack_columns(docs, doc=document_key()).join(contaminated, "doc", "left_anti")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Remove matched words and their trailing separators, keeping all rows. Clean and null texts are unchanged."""
    matches = _scan(docs, benchmark, ngram_size, broadcast_bytes).filter(
        F.col("end").isNotNull()
    )
    spans = broadcast_if_small(
        stored(merge_spans(matches, "doc")), 64 + 32 * F.size("spans")
    )
    # Split before each word. The prepended space ensures segment 0 is whatever precedes the first word.
    segments = F.split(
        F.concat(F.lit(" "), "row.text"), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
    )
    clean_segments = F.filter(
        segments,
        lambda _, i: ~F.exists(
            "spans", lambda span: (span["start"] < i) & (i <= span["end"])
        ),
    )
    clean_text = F.substr(F.array_join(clean_segments, ""), F.lit(2))
    with_spans = pack_columns(docs, doc=document_key()).join(spans, "doc", "left")
    return unpack_with_text(
        with_spans,
        F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(clean_text),
    )


def _tokenize() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _window_hash(length: int) -> Column:
    """Hash ``length`` words beginning at ``start``. Out-of-range words are null and do not affect the hash."""
    return F.xxhash64(
        *[F.get("words", F.col("start") + offset) for offset in range(length)]
    )


def _window_text() -> Column:
    return F.array_join(
        F.slice("words", F.greatest(F.col("start") + 1, F.lit(1)), F.col("length")), " "
    )


def _benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), _tokenize().alias("words")
    )
    items = items.withColumn(
        "length", F.least(F.size("words"), F.lit(ngram_size))
    ).filter("length > 0")
    ngrams = items.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    )
    grouped = ngrams.groupBy(
        _window_hash(ngram_size).alias("item_hash"),
        F.col("length").alias("item_length"),
        _window_text().alias("item_phrase"),
    )
    return stored(grouped.agg(F.collect_set("item_id").alias("item_ids")))


def _scan(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, broadcast_bytes: int
) -> DataFrame:
    """Scan the texts once, returning one row per verified match and one sentinel row (null ``end``) per document."""
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    ngrams = _benchmark_windows(benchmark, ngram_size)
    row_bytes = 64 + F.octet_length(F.concat_ws(" " * 16, "item_phrase", "item_ids"))
    total_bytes, lengths = ngrams.agg(
        F.sum(row_bytes), F.collect_set("item_length")
    ).first()
    lengths = sorted(lengths) or [ngram_size]

    # A start of -1 is a sentinel that represents the document itself and never matches.
    probes = (
        docs.select(document_key().alias("doc"), _tokenize().alias("words"))
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(-1), F.expr("greatest(size(words) - length, -1)"))
            ),
        )
        .withColumn("n_words", F.size("words").cast("bigint"))
    )
    is_ngram = F.col("start") >= 0
    is_sentinel = ~is_ngram & (F.col("length") == lengths[0])
    probe_hash = F.coalesce(
        *[F.when(F.col("length") == length, _window_hash(length)) for length in lengths]
    )
    if (total_bytes or 0) <= broadcast_bytes:
        # Wrapping the comparison in when() keeps the phrase out of the join key, so it is built only on a hash match.
        text_matches = F.when(
            is_ngram, _window_text() == F.col("item_phrase")
        ).otherwise(False)
        joined = probes.join(
            F.broadcast(ngrams),
            (probe_hash == F.col("item_hash")) & text_matches,
            "left",
        )
    else:
        flagged = with_membership(
            probes.withColumn("item_hash", probe_hash), ngrams, "item_hash", "likely"
        )
        candidates = (
            flagged.filter(F.col("likely") | is_sentinel)
            .withColumn("phrase", _window_text())
            .drop("item_hash")
        )
        joined = candidates.join(
            ngrams, (F.col("phrase") == F.col("item_phrase")) & is_ngram, "left"
        )
    result = joined.filter(F.col("item_length").isNotNull() | is_sentinel)
    return result.select(
        "doc",
        "n_words",
        "start",
        (F.col("start") + F.col("item_length")).alias("end"),
        "item_ids",
    )
