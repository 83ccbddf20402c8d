"""Detect exact and near-duplicate passages across documents using seed-chain-align.

1. Separate out exact duplicates. Seed each document with all its word k-mers, with k small enough that every
   passage has at least one unedited seed.
2. Join each seed to its first occurrence, so the number of pairs is linear, not quadratic, in the documents that
   share a passage. Chain each pair's matches with gap penalties, and align long chains at the word level.
3. The first document may contain only a fragment of a passage, and edits may leave only a short chain. So check
   each shared seed not yet covered by a passage against every other document that contains it, earliest first.
   Adjacent seeds are shuffled as one region, and edit distance bounds prune most regions before alignment.

Text repeated within a document is seeded once, and the result is propagated to its other occurrences.

Texts are tokenized on ASCII whitespace, with A-Z lowercased, and word offsets are zero-based. Documents are
ordered by id (nulls last), then by text hash. Rows with the same id and text count as one document, and
text that appears in only one document is left unchanged. Null and short texts have no passages.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.anchoring import search_tiles
from tillhouse.llm.chaining import align_chain, build_chains, merge_matches
from tillhouse.llm.frames import (
    DOCUMENT_KEY_TYPE,
    broadcast_if_small,
    document_key,
    keyed_texts,
    pack_columns,
    stored,
    stored_meanwhile,
    text_bytes,
    unpack_with_text,
)
from tillhouse.llm.hashing import TokenizedText, rolling_hashes, tokenize_rows
from tillhouse.llm.regions import surroundings
from tillhouse.llm.screening import sought_runs
from tillhouse.llm.seeding import (
    SEEDS_PER_CELL,
    find_first_occurrences,
    find_shared_runs,
)
from tillhouse.llm.spans import SPANS_TYPE, remove_spans, merge_spans, spans_or_empty
from tillhouse.llm.tasks import iter_chunks, map_batches, map_rows

_RANGES_SCHEMA = (
    "doc bigint, start int, end int, source bigint, source_start int, source_end int"
)
_BLOCK_WORDS = 250_000
_CHAINS_PER_BATCH = 1024
# Process a large corpus's seeds in slices so that only one slice's shuffle files are on disk at a time.
_SLICE_WORDS, _MOST_SLICES = 8_000_000, 4
# Approximate number of occurrences of one seed that a task indexes at a time.
_TILE_PLACES = 4096


@dataclass(frozen=True)
class PassageSearchConfig:
    """Parameters for duplicate passage detection.

    A passage has at least ``min_words`` words, at most ``1 - identity`` edits per word, and no edit at either end.
    ``seed_words`` defaults to the length of the longest run of words guaranteed to be left unedited.
    """

    min_words: int = 50
    identity: float = 0.8
    seed_words: int | None = None

    def __post_init__(self):
        if self.min_words < 3 or not 0.5 < self.identity <= 1:
            raise ValueError(
                "passages must have three words or more, and the identity be above 0.5 and at most 1"
            )
        max_seed_words = max(
            length for length in range(1, self.min_words - 1) if self.intact(length) > 0
        )
        if self.seed_words is None:
            object.__setattr__(self, "seed_words", max_seed_words)
        if not 1 <= self.seed_words <= max_seed_words:
            raise ValueError(
                f"seeds must have 1 to {max_seed_words} words, or a passage's edits could break them all"
            )

    @property
    def edit_rate(self) -> float:
        """Maximum edits per word, plus an epsilon so that passages exactly at the identity threshold qualify."""
        return 1 - self.identity + 1e-9

    @cached_property
    def reach(self) -> int:
        """Maximum passage length to consider, since any longer passage contains a shorter one."""
        return int(2 * self.min_words / self.identity)

    @cached_property
    def band(self) -> int:
        """Alignment band: the maximum edits in a passage of up to ``reach`` words, which bounds a word's shift."""
        return int(self.most_edits(self.reach))

    def most_edits(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.floor(self.edit_rate * lengths)

    def intact(self, run: int) -> int:
        """Return the minimum number of ``run``-word k-mers that a passage shares with its source.

        Each edit breaks at most ``run`` k-mers.
        """
        lengths = np.arange(self.min_words, self.reach + 1)
        return int((lengths - run + 1 - run * self.most_edits(lengths)).min())

    def seeds(self, words: TokenizedText) -> tuple[np.ndarray, np.ndarray]:
        """Return each k-mer's hash and offset, skipping those covered only by windows seen earlier in the document."""
        kmers = rolling_hashes(words.hashes, self.seed_words).view(np.int64)
        starts = np.arange(len(kmers), dtype=np.int32)
        if not _are_distinct(kmers):
            starts = starts[_reached(self.windows(words)[1], self.choices)]
        return kmers[starts], starts

    @property
    def choices(self) -> int:
        """Number of seeds in a window of ``min_words`` words."""
        return self.min_words - self.seed_words + 1

    def windows(self, words: TokenizedText) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``min_words`` window and a mask of first occurrences within the document."""
        hashes = rolling_hashes(words.hashes, self.min_words).view(np.int64)
        is_first = np.full(len(hashes), _are_distinct(hashes))
        if not is_first.all():
            is_first[np.unique(hashes, return_index=True)[1]] = True
        return hashes, is_first


def find_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return each passage (``doc_id``, ``start``, ``end``) with its ``edits`` from a span in an earlier ``source_id``.

    A passage repeated within a document is reported at its first occurrence.
    """
    passages = _detect_passages(keyed_texts(docs), search).where("source < doc")
    return passages.select(
        "doc.doc_id",
        "start",
        "end",
        F.col("source.doc_id").alias("source_id"),
        "source_start",
        "source_end",
        "edits",
    )


def remove_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove each duplicate passage from all but the first document that contains it, keeping every row.

    Adds ``removed`` (the deleted word spans), ``source_ids`` (the documents they duplicate) and ``shared``
    (spans shared with any earlier or later document). Other columns pass through unless they have one of
    these three names. Texts with nothing to remove, including nulls, are unchanged. Empty input returns
    an empty result.
    """
    result_schema = StructType.fromDDL(
        f"text binary, removed {SPANS_TYPE}, shared {SPANS_TYPE}"
    )
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def apply_removals_udf(
        removed: pa.Array, shared: pa.Array, texts: pa.Array
    ) -> pa.Array:
        rows = zip(removed.to_pylist(), shared.to_pylist(), *[texts.to_pylist()] * 2)
        return pa.array(
            [row[1] and _apply_removals(*row, search) for row in tokenize_rows(rows)],
            arrow_type,
        )

    passages = stored(_detect_passages(keyed_texts(docs), search))
    duplicates = passages.where("source < doc")
    shared_spans = passages.select("doc", "start", "end").union(
        duplicates.select("source", "source_start", "source_end")
    )
    sources = duplicates.groupBy("doc").agg(
        F.sort_array(F.collect_set("source.doc_id")).alias("source_ids")
    )
    removals = (
        merge_spans(duplicates, "doc").toDF("doc", "removed").join(sources, "doc")
    )
    doc_spans = stored(
        merge_spans(shared_spans, "doc")
        .toDF("doc", "shared")
        .join(removals, "doc", "left")
    )
    row_bytes = 128 + 32 * (
        F.size("shared")
        + F.coalesce(F.array_size("removed") + F.array_size("source_ids"), F.lit(0))
    )
    with_spans = pack_columns(docs, doc=document_key()).join(
        broadcast_if_small(doc_spans, row_bytes), "doc", "left"
    )

    affected_text = F.when(
        F.col("shared").isNotNull(), text_bytes("row.text")
    ).otherwise(F.lit(b""))
    cleaned = with_spans.withColumn(
        "outcome", apply_removals_udf("removed", "shared", affected_text)
    )
    row = F.col("row").withField(
        "source_ids", F.coalesce("source_ids", F.array().cast("array<bigint>"))
    )
    for name in ("removed", "shared"):
        row = row.withField(name, spans_or_empty(f"outcome.{name}"))
    return unpack_with_text(
        cleaned.withColumn("row", row),
        F.coalesce(F.col("outcome.text").cast("string"), "row.text"),
    )


def _apply_removals(
    removed: list[dict] | None,
    shared: list[dict],
    text: bytes,
    words: TokenizedText,
    search: PassageSearchConfig,
) -> tuple:
    """Propagate removed and shared spans to identical windows, then delete the removed spans from the text.

    Each word is deleted together with its trailing whitespace.
    """
    (hashes, is_first), length = search.windows(words), search.min_words

    def propagate_spans(spans: list[dict]) -> np.ndarray:
        covered = np.zeros(len(words.hashes), bool)
        for span in spans:
            covered[span["start"] : span["end"]] = True
        if not is_first.all():
            covered |= _reached(
                np.isin(hashes, hashes[_rolling_counts(covered, length) == length]),
                length,
            )
        return np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(
            -1, 2
        )

    removal_spans = propagate_spans(removed or [])
    cleaned_text = (
        remove_spans(text, np.append(words.starts, len(text))[removal_spans].tolist())
        if removed
        else None
    )
    return cleaned_text, *(
        list(map(tuple, spans.tolist()))
        for spans in (removal_spans, propagate_spans(shared))
    )


def _are_distinct(values: np.ndarray) -> bool:
    return bool(np.diff(np.sort(values)).all())


def _rolling_counts(flags: np.ndarray, length: int) -> np.ndarray:
    """Count the true flags in each sliding window of size ``length``."""
    prefix_sums = np.concatenate([[0], np.cumsum(flags)])
    return prefix_sums[length:] - prefix_sums[:-length]


def _reached(start_mask: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by windows of size ``length`` that begin where ``start_mask`` is set."""
    return _rolling_counts(np.pad(start_mask, length - 1), length) > 0


def _detect_passages(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return shared passages with their ``source``, which is a later document only if no earlier one has the span."""
    exact_duplicates = stored(_find_exact_duplicates(stored(texts.select("doc"))))
    docs = stored(
        _tokenize_and_index_docs(
            texts.join(
                broadcast_if_small(exact_duplicates.select("doc")), "doc", "left_anti"
            ),
            search,
        )
    )
    n_words = docs.agg(F.sum("n_words")).first()[0] or 0
    n_slices = min(n_words // _SLICE_WORDS + 1, _MOST_SLICES)
    shared_seeds = _find_shared_seeds(docs, n_words, n_slices, search)
    aligned = stored(
        _align_chains(
            docs, _chain_matches(_matches(shared_seeds, search), search), search
        )
    )
    candidates = _find_candidate_occurrences(
        shared_seeds, stored(_find_unaligned_seeds(docs, shared_seeds, aligned, search))
    )
    candidate_slices = (
        candidates.where(F.pmod("cell", F.lit(n_slices)) == slice_id)
        for slice_id in range(n_slices)
    )
    slice_results = [
        stored(_searched(docs, slice_df, search)) for slice_df in candidate_slices
    ]
    passages = aligned.union(
        _drop_nested_passages(reduce(DataFrame.union, slice_results))
    )
    for side in ("doc", "source"):
        keys = docs.select(F.col("doc").alias(side), "key")
        passages = (
            passages.join(keys, side)
            .withColumn(side, F.col("key"))
            .select(*passages.columns)
        )
    full_doc_matches = exact_duplicates.join(
        docs.selectExpr("key as source", "n_words"), "source"
    )
    return passages.union(
        full_doc_matches.selectExpr(
            "doc", "0", "n_words", "source", "0", "n_words", "0"
        )
    )


def _find_exact_duplicates(keys: DataFrame) -> DataFrame:
    """Return each exact duplicate with the first document that has the same text as its ``source``."""
    by_text = keys.groupBy(F.col("doc.version").alias("text"))
    canonical_docs = stored(
        by_text.agg(F.min("doc").alias("source"), F.count("*").alias("copies")).where(
            "copies > 1"
        )
    )
    duplicates = keys.join(canonical_docs, F.col("doc.version") == F.col("text")).where(
        "doc != source"
    )
    return duplicates.select("doc", "source").distinct()


def _tokenize_and_index_docs(
    texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Tokenize each document once, drop those shorter than ``min_words``, and assign ``doc`` ids in ``key`` order."""

    def tokenize_partition(rows):
        distinct_rows = (next(group) for _, group in groupby(rows, itemgetter(1)))
        eligible_rows = (
            row
            for row in tokenize_rows(distinct_rows)
            if len(row[2].hashes) >= search.min_words
        )
        for block in iter_chunks(
            eligible_rows, _BLOCK_WORDS, lambda row: len(row[2].hashes)
        ):
            for doc, key, words in block:
                hashes = np.maximum(words.hashes.astype("u4"), 1)
                seed_mask = np.zeros(len(words.hashes), bool)
                seed_mask[search.seeds(words)[1]] = True
                yield block[0][0], doc, key, len(
                    hashes
                ), hashes.tobytes(), seed_mask.tobytes()

    ordered = texts.repartitionByRange("doc").sortWithinPartitions("doc")
    schema = f"block bigint, doc bigint, key {DOCUMENT_KEY_TYPE}, n_words int, words binary, seeded binary"
    return map_rows(
        ordered.select(F.monotonically_increasing_id().alias("number"), "doc", "text"),
        tokenize_partition,
        schema,
    )


def _find_shared_seeds(
    docs: DataFrame, n_words: int, n_slices: int, search: PassageSearchConfig
) -> DataFrame:
    """Pair each occurrence of a seed found in multiple documents with its first occurrence, grouped into runs."""
    with ExitStack() as stack:
        slices = (
            find_first_occurrences(
                docs, n_words, search.seed_words, _TILE_PLACES, slice_id, n_slices
            )
            for slice_id in range(n_slices)
        )
        first_occurrences = [
            stack.enter_context(stored_meanwhile(slice_df)) for slice_df in slices
        ]
        return stored(
            find_shared_runs(
                docs, reduce(DataFrame.union, first_occurrences), search.seed_words
            )
        )


def _matches(shared_seeds: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Convert seed runs to word matches with earlier sources, keeping pairs whose matches span at least ``min_words``."""
    matches = shared_seeds.where("doc != source").withColumn(
        "length", F.col("length") + (search.seed_words - 1)
    )
    pair_window = Window.partitionBy("doc", "source")
    spans = matches.withColumn(
        "span",
        F.max(F.expr("start + length")).over(pair_window)
        - F.min("start").over(pair_window),
    )
    return spans.where(F.col("span") >= search.min_words).select(
        "doc", "source", "start", "at", "length"
    )


def _chain_matches(matches: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return chains spanning at least ``min_words``, with padded ranges in both documents and relative match offsets.

    Seeds in shorter chains remain unaligned and fall back to the exact search in :func:`_searched`.
    """
    margin = 2 * search.min_words

    def chain_partition(rows):
        for pair, group in groupby(rows, itemgetter(0, 1)):
            for chain in build_chains(merge_matches(row[2:] for row in group)):
                first, last = chain[0], chain[-1]
                if last.start + last.length - first.start >= search.min_words:
                    start, source_start = max(first.start - margin, 0), max(
                        first.source_start - margin, 0
                    )
                    end, source_end = (
                        offset + last.length + margin
                        for offset in (last.start, last.source_start)
                    )
                    offsets = [
                        (match.start - start, match.source_start - source_start)
                        for match in chain
                    ]
                    yield pair[0], start, end, pair[
                        1
                    ], source_start, source_end, offsets

    # At most one match starts at each word, so a pair's match count is bounded by the document length.
    sorted_matches = matches.sortWithinPartitions("doc", "source")
    chains = map_rows(
        sorted_matches, chain_partition, f"{_RANGES_SCHEMA}, places array<array<int>>"
    )
    return stored(chains.withColumn("chain", F.monotonically_increasing_id()))


def _align_chains(
    docs: DataFrame, chains: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Extract only the words around each chain from both documents, and align them."""

    def extract_segments(rows):
        for requests, words in rows:
            hashes = np.frombuffer(words, "u4")
            for request in requests:
                yield request["chain"], request["is_source"], hashes[
                    request["start"] : request["end"]
                ].tobytes()

    def align_segments(rows):
        for doc, start, source, source_start, offsets, *buffers in rows:
            words, source_words = (
                np.frombuffer(buffer, "u4").tolist() for buffer in buffers
            )
            for alignment in align_chain(
                words, source_words, offsets, search.identity, search.min_words // 2
            ):
                if alignment.end - alignment.start >= search.min_words:
                    source_range = (
                        source_start + alignment.source_start,
                        source_start + alignment.source_end,
                    )
                    yield doc, start + alignment.start, start + alignment.end, source, *source_range, alignment.edits

    doc_ranges = chains.select(
        "doc", "chain", F.lit(False).alias("is_source"), "start", "end"
    )
    ranges = doc_ranges.union(
        chains.select("source", "chain", F.lit(True), "source_start", "source_end")
    )
    # Batch the range lookups to keep rows small when one document is the source of many chains.
    batches = ranges.groupBy("doc", F.expr(f"chain div {_CHAINS_PER_BATCH}"))
    range_requests = stored(
        batches.agg(
            F.collect_list(F.struct(*doc_ranges.columns[1:])).alias("wanted")
        ).select("doc", "wanted")
    )
    with_requests = docs.join(
        broadcast_if_small(range_requests, 64 + 48 * F.size("wanted")), "doc"
    ).select("wanted", "words")
    segments_by_chain = map_rows(
        with_requests, extract_segments, "chain bigint, is_source boolean, words binary"
    ).groupBy("chain")
    segment_pairs = segments_by_chain.agg(
        F.max(F.when(~F.col("is_source"), F.col("words"))).alias("words"),
        F.max(F.when(F.col("is_source"), F.col("words"))).alias("source_words"),
    )
    alignment_inputs = chains.join(segment_pairs, "chain").drop(
        "chain", "end", "source_end"
    )
    return map_rows(
        alignment_inputs, align_segments, f"{_RANGES_SCHEMA}, edits int"
    ).distinct()


def _find_unaligned_seeds(
    docs: DataFrame,
    shared_seeds: DataFrame,
    aligned: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return runs with a ``seeks`` bitmask of the seeds that no alignment covers but that could be in a passage.

    The ``continues`` bitmask marks those that extend the previous seed's search. A new search begins at the
    start of each run and every ``min_words`` words after that.
    """
    runs = shared_seeds.groupBy("doc").agg(
        F.flatten(F.collect_list(F.array(*shared_seeds.columns[1:]))).alias("runs")
    )
    source_ranges = aligned.selectExpr(
        "source as doc", "source_start as start", "source_end as end"
    )
    for name, ranges in (("own", aligned), ("lent", source_ranges)):
        runs = runs.join(merge_spans(ranges, "doc").toDF("doc", name), "doc", "left")
    doc_runs = runs.join(docs.select("doc", "n_words", "seeded"), "doc")
    schema = ", ".join(
        f"{name} bigint" for name in (*shared_seeds.columns, "seeks", "continues")
    )
    return map_batches(doc_runs, partial(sought_runs, search=search), schema)


def _find_candidate_occurrences(
    shared_seeds: DataFrame, unaligned: DataFrame
) -> DataFrame:
    """Return all occurrences of the query seeds, by cell. Bit n represents the seed n words after a row's ``anchor``."""
    cell = F.xxhash64(
        "source", F.expr(f"at div {SEEDS_PER_CELL}"), F.col("tiles").cast("int")
    ).alias("cell")
    key_cols = (
        "doc",
        cell,
        "tiles",
        F.expr(f"start - at % {SEEDS_PER_CELL}").alias("anchor"),
    )
    queries = unaligned.select(
        *key_cols, F.col("seeks").alias("holds"), "seeks", "continues"
    )
    query_masks = stored(queries.groupBy("cell").agg(F.bit_or("seeks").alias("sought")))
    runs = shared_seeds.select(
        *key_cols,
        F.expr(f"shiftleft(shiftleft(1L, length) - 1, at % {SEEDS_PER_CELL})").alias(
            "seeds"
        ),
    )
    candidates = runs.join(query_masks, "cell").selectExpr(
        *queries.columns[:4], "seeds & sought as holds", "0L", "0L"
    )
    occurrences = queries.union(candidates.where("holds != 0")).groupBy(
        *queries.columns[:4]
    )
    return stored(
        occurrences.agg(*[F.bit_or(name).alias(name) for name in queries.columns[4:]])
    )


def _searched(
    docs: DataFrame, wanted: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find passages that contain the seeds in ``wanted``.

    Each cell's regions are hash-partitioned into tiles, and query regions are replicated to all of the cell's tiles.
    """
    occurrences = stored(
        wanted.groupBy("doc").agg(
            F.flatten(F.collect_list(F.array(*wanted.columns[1:]))).alias("places")
        )
    )
    candidate_docs = docs.join(
        broadcast_if_small(occurrences, 64 + 8 * F.size("places")), "doc"
    ).select("doc", "places", "words")
    schema = "doc bigint, cell bigint, tiles int, origin int, seeks boolean, anchors binary, words binary"
    primary_tile = F.pmod(F.xxhash64("doc", "origin"), F.col("tiles"))
    tiles = F.when(F.col("seeks"), F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(
        F.array(primary_tile)
    )
    tiled = map_batches(
        candidate_docs, partial(surroundings, search=search), schema
    ).withColumn("tile", F.explode(tiles))
    key_cols = (F.col("tile") != primary_tile).alias("visits"), F.xxhash64(
        "cell", "tile"
    ).alias("tile")
    regions = tiled.select(*key_cols, "doc", "origin", "anchors", "words")
    repartitioned = regions.repartition("tile").sortWithinPartitions(
        "tile", "visits", "doc", "origin"
    )
    return map_rows(
        repartitioned,
        partial(search_tiles, search=search),
        f"{_RANGES_SCHEMA}, edits int",
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage, since multiple seeds can find the same one.

    Passages with earlier sources and those with later sources are deduplicated separately.
    """
    sort_cols = "start", F.desc("end"), "source", "edits", "source_start", "source_end"
    window = Window.partitionBy("doc", F.expr("source < doc")).orderBy(*sort_cols)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        passages.withColumn("reached", F.max("end").over(preceding_rows))
        .where("end > coalesce(reached, 0)")
        .drop("reached")
    )
