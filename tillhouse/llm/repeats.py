"""Find and remove long exact repeats in a corpus using a distributed suffix array.

Suffixes are partitioned by anchor: the minimizer (lowest-hashing short substring) of their first ``min_bytes``
bytes. All occurrences of a repeat therefore land in the same bucket. Adjacent suffixes usually share an anchor
and are shuffled together as one text segment. Segments whose anchor occurs once are never shuffled, identical
segments are sorted only once, and buckets that are still oversized are split using longer anchors.
:mod:`~tillhouse.llm.suffix_array` finds the maximal repeats in each bucket.

Text is processed as UTF-8 bytes, with null treated as empty. A repeat may overlap itself or occur twice in one
document, but never crosses document boundaries. Each row is a document, so duplicate rows count as repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    DOCUMENT_KEY_TYPE,
    broadcast_if_small,
    document_key,
    keyed_texts,
    pack_columns,
    stored,
    text_bytes,
    unpack_columns,
)
from tillhouse.llm.hashing import (
    combine_hashes,
    find_minimizers,
    mix64,
    sliding_uint64_view,
)
from tillhouse.llm.spans import remove_spans, merge_spans, spans_or_empty
from tillhouse.llm.suffix_array import Repeat, find_maximal_repeats
from tillhouse.llm.tasks import iter_chunks, map_rows

MIN_BYTES = 400
MAX_BUCKET_SEGMENTS = 512
_SORT_BATCH_BYTES = 4 << 20
_HASH_BATCH_BYTES = 1 << 16
_STRIDES = (64, 8, 1)


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return each maximal repeat (``repeat_id``, ``length``) with all its occurrences (``doc_id``, byte ``start``).

    If a substring of a repeat also occurs elsewhere, that substring forms its own group, and the longer
    repeat may be reported as the parts around it. Together the groups cover every repeated byte.
    """

    def iter_occurrences(
        repeats: Iterable[Repeat], _: int
    ) -> Iterator[tuple[int, int, int]]:
        return (
            (row, column, column + length)
            for column, length, rows in repeats
            for row in rows.tolist()
        )

    matches = _scan_repeats(docs, min_bytes, bucket_segments, iter_occurrences)
    length = F.col("until") - F.col("since")
    fragment_hash = F.xxhash64(
        F.substring("content", F.col("since") + 1, length)
    ).alias("piece")
    starts = F.expr(
        "explode(sequence(start + since, start + since + (times - 1) * period, period))"
    )
    fragments = matches.select(
        fragment_hash, length.alias("length"), "doc", starts.alias("start")
    )
    return _merge_adjacent_repeats(stored(fragments), min_bytes)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return all rows with their repeated byte ``spans``, including first occurrences, and the remaining ``kept`` bytes.

    ``kept`` is binary because a repeat may end mid-character. Null and duplicate ids do not affect the result.
    Existing ``spans`` and ``kept`` columns are overwritten; the rest pass through. Empty input gives an empty result.
    """

    def iter_covered_ranges(
        repeats: Iterable[Repeat], num_segments: int
    ) -> Iterator[tuple[int, int, int]]:
        # All repeats in a segment contain its anchor, so their union is one range.
        starts = np.zeros(num_segments, int)
        ends = np.zeros(num_segments, int)
        for column, length, rows in repeats:
            starts[rows], ends[rows] = column, np.maximum(ends[rows], column + length)
        covered = np.flatnonzero(ends)
        return zip(covered.tolist(), starts[covered].tolist(), ends[covered].tolist())

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        ranges = (
            [(span["start"], span["end"]) for span in doc_spans or []]
            for doc_spans in spans.to_pylist()
        )
        return pa.array(
            [
                remove_spans(text.as_py() or b"", doc_ranges)
                for text, doc_ranges in zip(texts, ranges)
            ],
            pa.binary(),
        )

    matches = _scan_repeats(docs, min_bytes, bucket_segments, iter_covered_ranges)
    ranges = matches.selectExpr(
        "doc", "start + since as start", "start + until + (times - 1) * period as end"
    )
    spans = broadcast_if_small(
        stored(merge_spans(ranges, "doc")), 64 + 32 * F.size("spans")
    )
    docs_with_spans = pack_columns(docs, doc=document_key()).join(spans, "doc", "left")
    text = text_bytes("row.text")
    has_repeats = F.col("spans").isNotNull()
    deduplicated_text = F.when(
        has_repeats, remove_spans_udf(F.when(has_repeats, text), "spans")
    ).otherwise(text)
    return unpack_columns(
        docs_with_spans, spans=spans_or_empty("spans"), kept=deduplicated_text
    )


def _merge_adjacent_repeats(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Merge repeats from adjacent segments whose occurrences have the same relative offsets."""
    first_occurrences = fragments.groupBy("piece").agg(
        F.min(F.struct("doc", "start")).alias("head")
    )
    layout_hash = F.sum(
        F.xxhash64("doc", F.col("start") - F.col("head.start")).cast("decimal(20,0)")
    ).alias("layout")
    groups = (
        fragments.join(stored(first_occurrences), "piece")
        .groupBy("piece", "length", "head.doc", "head.start")
        .agg(layout_hash)
    )
    window_starts = stored(
        groups.withColumn("end", F.col("start") + F.col("length") - min_bytes + 1)
    )
    merged_spans = merge_spans(window_starts, "layout", "doc").select(
        "layout", "doc", F.inline("spans")
    )
    leading_fragments = merged_spans.join(
        window_starts.drop("end"), ["layout", "doc", "start"]
    )
    lengths = leading_fragments.select(
        "piece", (F.col("end") - F.col("start") + min_bytes - 1).alias("length")
    )
    merged_repeats = fragments.drop("length").join(lengths, "piece")
    return merged_repeats.select(
        F.col("piece").alias("repeat_id"), "length", "doc.doc_id", "start"
    )


def _scan_repeats(
    docs: DataFrame,
    min_bytes: int,
    bucket_segments: int,
    extract_ranges: Callable[[Iterable[Repeat], int], Iterable[tuple[int, int, int]]],
) -> DataFrame:
    """Join each segment to the ranges (``since``, ``until``) that ``extract_ranges`` derives from the maximal repeats."""
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")

    def search_buckets(rows):
        buckets = (list(bucket) for _, bucket in groupby(rows, itemgetter(0)))
        for batch in iter_chunks(
            buckets, _SORT_BATCH_BYTES // (2 * min_bytes + 256), len
        ):
            distinct_rows = [row for bucket in batch for row in bucket]
            # One extra copy is enough to represent all duplicates of a segment.
            anchors, variants, anchor_offsets, contents, _ = zip(
                *distinct_rows, *(row for row in distinct_rows if row[-1] > 1)
            )
            columns = [min_bytes - anchor_offset for anchor_offset in anchor_offsets]
            for row, start, end in extract_ranges(
                find_maximal_repeats(anchors, columns, contents, min_bytes),
                len(anchors),
            ):
                if row < len(distinct_rows):
                    yield anchors[row], variants[row], start - columns[
                        row
                    ], end - columns[row]

    segments = _split_oversized_buckets(
        _find_shared_segments(keyed_texts(docs), min_bytes), min_bytes, bucket_segments
    )
    variants = segments.groupBy("anchor", "variant", "lead", "content").sum("times")
    buckets = variants.repartition("anchor").sortWithinPartitions("anchor")
    ranges = map_rows(
        buckets, search_buckets, "anchor bigint, variant bigint, since int, until int"
    )
    return segments.join(ranges, ["anchor", "variant"])


def _find_shared_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the segments whose ``anchor`` occurs more than once. ``lead`` is the anchor's byte offset in ``content``.

    Periodic text is run-length encoded: one row represents ``times`` consecutive copies, ``period`` bytes apart.
    """

    def segment_documents(rows):
        return (
            (doc, *_segment_text(text, min_bytes))
            for doc, text in rows
            if len(text) >= min_bytes
        )

    def extract_segment_content(rows):
        for doc, text, doc_segments in rows:
            for anchor, anchor_offset, start, end, repeat_count in map(
                dict.values, doc_segments
            ):
                yield doc, start, repeat_count, end - start - min_bytes + 1, anchor, anchor_offset, text[
                    start:end
                ]

    fields = ("anchor", "lead", "start", "end", "times")
    schema = f"doc {DOCUMENT_KEY_TYPE}, anchor array<bigint>" + "".join(
        f", {name} array<int>" for name in fields[1:]
    )
    segments = stored(map_rows(texts, segment_documents, schema)).select(
        "doc", F.inline(F.arrays_zip(*fields))
    )
    shared_anchors = stored(
        segments.groupBy("anchor")
        .agg(F.sum("times").alias("count"))
        .filter("count > 1")
        .select("anchor")
    )
    shared_segments = segments.join(shared_anchors, "anchor", "left_semi")
    segments_by_doc = stored(
        shared_segments.groupBy("doc").agg(
            F.collect_set(F.struct(*fields)).alias("wanted")
        )
    )
    texts_with_segments = texts.join(segments_by_doc, "doc")
    schema = f"doc {DOCUMENT_KEY_TYPE}, start int, times int, period int, anchor bigint, lead int, content binary"
    return stored(
        map_rows(texts_with_segments, extract_segment_content, schema).withColumn(
            "variant", F.xxhash64("content")
        )
    )


def _segment_text(text: bytes, min_bytes: int) -> list[np.ndarray]:
    """Return the anchor, anchor offset, start, end and repeat count of each run of windows that share a minimizer."""
    anchor_bytes = 1 << max((min_bytes // 4).bit_length() - 1, 0)
    num_windows = len(text) - min_bytes + 1
    chunks = []
    for offset in range(0, num_windows, _HASH_BATCH_BYTES):
        hashes = _hash_byte_windows(
            text[offset : offset + _HASH_BATCH_BYTES + min_bytes - 1], anchor_bytes
        )
        minimizers = find_minimizers(hashes, min_bytes - anchor_bytes + 1)
        run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
        chunks.append(
            (
                hashes[minimizers[run_starts]].view(np.int64),
                minimizers[run_starts] + offset,
                run_starts + offset,
            )
        )
    anchors, positions, starts = map(np.concatenate, zip(*chunks))
    is_new_anchor = np.diff(positions, prepend=-1) != 0
    anchors = anchors[is_new_anchor]
    anchor_offsets = (positions - starts)[is_new_anchor]
    starts = starts[is_new_anchor]
    ends = np.append(starts[1:], num_windows) + min_bytes - 1

    is_first_copy = np.ones(len(starts), bool)
    for row in np.flatnonzero(anchors[1:] == anchors[:-1]):
        is_first_copy[row + 1] = (
            text[starts[row] : ends[row]] != text[starts[row + 1] : ends[row + 1]]
        )
    repeat_counts = np.diff(np.flatnonzero(is_first_copy), append=len(starts))
    return [
        anchors[is_first_copy],
        *np.array(
            [
                anchor_offsets[is_first_copy],
                starts[is_first_copy],
                ends[is_first_copy],
                repeat_counts,
            ],
            np.int32,
        ),
    ]


def _hash_byte_windows(data: bytes, length: int) -> np.ndarray:
    """Hash every window of ``length`` bytes by repeated doubling. ``length`` must be a power of two."""
    hashes, width = (
        (sliding_uint64_view(data).copy(), 8)
        if length >= 8
        else (np.frombuffer(data, np.uint8).astype(np.uint64), 1)
    )
    while width < length:
        hashes = combine_hashes(hashes[:-width], hashes[width:])
        width = 2 * width
    return mix64(hashes)


def _split_oversized_buckets(
    segments: DataFrame, min_bytes: int, max_segments: int
) -> DataFrame:
    """Split buckets until none has more than ``max_segments`` distinct segments.

    At stride 1, all segments in a bucket are identical.
    """
    completed_dfs = []
    for stride in (stride for stride in _STRIDES if stride <= min_bytes):
        bucket_sizes = segments.groupBy("anchor").agg(
            F.count_distinct("variant").alias("size")
        )
        oversized = stored(
            bucket_sizes.filter(F.col("size") > max_segments).select("anchor")
        )
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        completed_dfs.append(segments.join(oversized, "anchor", "left_anti"))
        segments = stored(
            _split_segments(
                segments.join(oversized, "anchor", "left_semi"), min_bytes, stride
            )
        )
    return reduce(DataFrame.unionByName, completed_dfs, segments)


def _split_segments(segments: DataFrame, min_bytes: int, stride: int) -> DataFrame:
    """Split segments into runs of ``stride`` windows, each anchored on all the bytes that such windows share.

    Runs are numbered relative to the original anchor, so identical windows still get identical anchors.
    """
    last_window = F.length("content") - min_bytes
    run_indices = F.sequence(
        ((F.col("lead") - last_window) / stride).cast("int"),
        (F.col("lead") / stride).cast("int"),
    )
    overlap_start = F.col("lead") - F.col("run") * stride
    first = F.greatest(overlap_start - stride + 1, F.lit(0))
    last = F.least(overlap_start, last_window)
    subsegments = segments.withColumn("run", F.explode(run_indices)).select(
        "doc",
        "times",
        "period",
        (F.col("start") + first).alias("start"),
        F.xxhash64(
            "anchor",
            "run",
            F.substring("content", overlap_start + 1, min_bytes - stride + 1),
        ).alias("anchor"),
        (F.col("lead") - first).alias("lead"),
        F.substring("content", first + 1, last - first + min_bytes).alias("content"),
    )
    return subsegments.withColumn("variant", F.xxhash64("content"))
