"""Extract the regions of words around a cell's seeds, and prune region pairs that cannot share a passage.

Every filter uses a lower bound on the edit distance, so no valid passage is pruned. Hash collisions can cause
false positives in word lookups, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from tillhouse.llm.hashing import mix64
from tillhouse.llm.seeding import SEEDS_PER_CELL, find_equal_runs, expand_ranges

if TYPE_CHECKING:
    from tillhouse.llm.passages import PassageSearchConfig

# Batch sizes: candidate pairs generated at a time, and regions per vectorized check.
LOT_PAIRS, _LOT_ROWS = 500_000, 512
_WORD_SLOTS = 2048
_ROUNDING_TOLERANCE = 1e-2
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


def surroundings(docs: pa.RecordBatch, search: PassageSearchConfig) -> Iterator[list]:
    """Yield batches of regions as the columns doc, cell, tiles, origin, a query flag, anchors and words.

    Each ``doc`` has ``words`` and ``places``, with six integers per entry: cell, tiles, anchor and three bitmasks.
    A region spans two cells' seeds from its origin plus ``reach`` words on either side, zero-padded outside the text.
    """
    width = 2 * (search.reach + SEEDS_PER_CELL - 1) + search.seed_words
    texts = docs["words"].to_pylist()
    padded = np.frombuffer(bytes(4 * width).join([b"", *texts, b""]), "u4")
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)
    offsets = np.cumsum(
        [width - search.reach, *(len(text) // 4 + width for text in texts)]
    )

    locations = docs["places"].flatten().to_numpy().reshape(-1, 6)
    doc_idx = docs["places"].value_parent_indices().to_numpy()[::6]
    cells, tiles, anchors, seed_masks, query_masks, continuation_masks = locations[
        np.lexsort([*locations.T[2::-1], doc_idx])
    ].T
    origins = anchors - anchors % SEEDS_PER_CELL
    doc_numbers = docs["doc"].to_numpy()[doc_idx]
    anchors = np.column_stack(
        [anchors - origins, seed_masks, query_masks, continuation_masks]
    ).astype("u4")
    group_starts, sizes = find_equal_runs(doc_idx, cells, tiles, origins)
    keys = [
        *(column[group_starts] for column in (doc_numbers, cells, tiles, origins)),
        np.logical_or.reduceat(query_masks, group_starts),
    ]
    for batch in _split_into_batches(np.arange(len(group_starts))):
        packed_anchors = _to_binary_array(
            anchors[expand_ranges(group_starts[batch], sizes[batch])[1]], sizes[batch]
        )
        packed_words = _to_binary_array(
            windows[
                offsets[doc_idx[group_starts[batch]]] + origins[group_starts[batch]]
            ],
            np.ones_like(batch),
        )
        yield [*(key[batch] for key in keys), packed_anchors, packed_words]


def iter_batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below ``LOT_PAIRS``."""
    starts, lengths = find_equal_runs((sizes.cumsum() - sizes) // LOT_PAIRS)
    return map(slice, starts, starts + lengths)


class Regions:
    """Region rows of (tile, doc, origin, anchors, words), sorted by the first three fields, and their seed occurrences.

    Each anchor is four integers: its offset from the origin, and bitmasks of its present, query and continuation seeds.
    """

    def __init__(self, rows: Sequence[tuple], search: PassageSearchConfig):
        self._search, (*keys, anchors, words) = search, zip(*rows)
        self.tiles, self.docs, self.origins = map(np.array, keys)
        self.words = np.frombuffer(b"".join(words), "u4").reshape(len(rows), -1)
        offsets, seed_masks, query_masks, continuation_masks = (
            np.frombuffer(b"".join(anchors), "u4").reshape(-1, 4).T
        )
        anchor_idx, seeds = np.nonzero(
            seed_masks[:, None] >> np.arange(SEEDS_PER_CELL, dtype="u4") & 1
        )
        row_idx = np.repeat(
            np.arange(len(rows)), [len(packed) // 16 for packed in anchors]
        )[anchor_idx]
        order = np.argsort(row_idx * SEEDS_PER_CELL + seeds, kind="stable")
        anchor_idx, self.seeds, self.owners = (
            anchor_idx[order],
            seeds[order],
            row_idx[order],
        )
        self.columns = (search.reach + offsets[anchor_idx] + self.seeds).astype("i4")
        self.starts = self.origins[self.owners] + self.columns - search.reach
        self.place_docs, self._offsets = (
            self.docs[self.owners],
            self.owners * self.words.shape[1] + self.columns,
        )
        self.preceding = self.words[self.owners, self.columns - 1]
        self.seeks, self.continues = (
            masks[anchor_idx] >> self.seeds & 1 > 0
            for masks in (query_masks, continuation_masks)
        )
        row_starts, self.sizes = find_equal_runs(self.owners)
        self.first, self.last = np.minimum.reduceat(
            self.columns, row_starts
        ), np.maximum.reduceat(self.columns, row_starts)
        self._indexed, self._indexes = {}, {}

    def word_at(self, occurrences: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the word at ``offset`` from each seed occurrence."""
        return self.words.take(self._offsets[occurrences] + offset)

    def words_at(
        self, occurrences: np.ndarray, offset: np.ndarray | int, length: int
    ) -> np.ndarray:
        """Return ``length`` words starting at ``offset`` from each seed occurrence."""
        windows = np.lib.stride_tricks.sliding_window_view(self.words, length, axis=1)
        return windows[self.owners[occurrences], self.columns[occurrences] + offset]

    def outwards(self, occurrences: np.ndarray) -> np.ndarray:
        """Return one column per occurrence with its reversed left context, then one each with its right context."""
        reach = self._search.reach
        seed_words = self._search.seed_words
        contexts = self.words_at(occurrences, -reach, reach)[:, ::-1], self.words_at(
            occurrences, seed_words, reach
        )
        return np.ascontiguousarray(np.vstack(contexts).T)

    def partners(self, queries: Regions) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted batches of candidate pairs: a row of ``queries`` and a source row from a different document."""
        rows = np.unique(queries.owners[queries.seeks])
        rows = np.concatenate(
            [self._hopeful(queries, batch) for batch in _split_into_batches(rows)]
        )
        lows, highs = (
            self.tiles.searchsorted(queries.tiles[rows], side)
            for side in ("left", "right")
        )
        for batch_slice in iter_batch_slices(
            np.maximum(highs - lows, LOT_PAIRS // _LOT_ROWS)
        ):
            unresolved = np.arange(len(rows))[batch_slice]
            candidates = []
            for ngram_size in (2, 1):
                is_unresolved, pairs = self._sharing(
                    queries, rows[unresolved], (highs - lows)[unresolved], ngram_size
                )
                unresolved = unresolved[is_unresolved]
                candidates = candidates + pairs
            query_idx, source_idx = expand_ranges(
                lows[unresolved], (highs - lows)[unresolved]
            )
            pairs = np.sort(
                np.concatenate(
                    [
                        *candidates,
                        rows[unresolved][query_idx] * len(self.docs) + source_idx,
                    ]
                )
            )
            query_idx, source_idx = np.divmod(pairs, len(self.docs))
            is_cross_doc = queries.docs[query_idx] != self.docs[source_idx]
            yield query_idx[is_cross_doc], source_idx[is_cross_doc]

    def same_seed(
        self, queries: Regions, query_idx: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query occurrence with the occurrences of the same seed in its source row.

        A continuation seed is only paired with occurrences that have a different preceding word.
        """
        keys, order, bounds = self._by_seed
        seed_keys = rows * SEEDS_PER_CELL + queries.seeds[query_idx]
        lookup_keys = seed_keys << 32 | queries.preceding[query_idx]
        low = keys.searchsorted(lookup_keys)
        high = keys.searchsorted(lookup_keys, "right")
        starts = np.stack(
            [bounds[seed_keys], np.where(queries.continues[query_idx], high, low)],
            axis=1,
        ).ravel()
        range_idx, source_idx = expand_ranges(
            starts, np.stack([low, bounds[seed_keys + 1]], axis=1).ravel() - starts
        )
        return query_idx[range_idx >> 1], order[source_idx]

    @cached_property
    def _by_seed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted (row, seed, preceding word) keys, their occurrence indices, and the start of each (row, seed) group."""
        keys = (self.owners * SEEDS_PER_CELL + self.seeds) << 32 | self.preceding
        order = np.argsort(keys)
        return (
            keys[order],
            order,
            keys[order].searchsorted(
                np.arange(len(self.docs) * SEEDS_PER_CELL + 1) << 32
            ),
        )

    def reading_like(
        self, queries: Regions, query_idx: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sorted source occurrences, and the start and size of the range matching each query's seed and words.

        Only one byte of each word is compared, so a range may contain false positives.
        """
        if not len(query_idx):
            return query_idx, query_idx, query_idx
        source_seeds = (
            self.tiles.searchsorted(self.tiles)[self.owners] * SEEDS_PER_CELL
            + self.seeds
        )
        query_seeds = (
            self.tiles.searchsorted(queries.tiles)[queries.owners[query_idx]]
            * SEEDS_PER_CELL
            + queries.seeds[query_idx]
        )
        occurrences = np.flatnonzero(np.isin(source_seeds, query_seeds))
        width = lengths.max()
        sort_keys = np.concatenate(
            [
                _build_sort_keys(source_seeds[batch], self.words_at(batch, 0, width))
                for batch in _split_into_batches(occurrences)
            ]
        )
        order, (lows, highs) = np.argsort(sort_keys), np.empty((2, len(query_idx)), int)
        sort_keys = sort_keys[order]
        for batch in _split_into_batches(np.arange(len(query_idx))):
            words = queries.words_at(query_idx[batch], 0, width)
            is_padding = np.arange(width) >= lengths[batch, None]
            lows[batch] = sort_keys.searchsorted(
                _build_sort_keys(query_seeds[batch], np.where(is_padding, 0, words))
            )
            highs[batch] = sort_keys.searchsorted(
                _build_sort_keys(query_seeds[batch], np.where(is_padding, 255, words)),
                "right",
            )
        return occurrences[order], lows, highs - lows

    def could_match(
        self, queries: Regions, rows: np.ndarray, source_rows: np.ndarray
    ) -> np.ndarray:
        """Check whether both rows of each (query, source) pair have a span made mostly of the other's words.

        The source span may be as short as a passage's matched words, but each word the query lacks counts as an edit.
        """
        is_candidate = np.zeros(len(rows), bool)
        min_matched = self._search.intact(1)
        for batch in _split_into_batches(np.arange(len(rows))):
            source_matches = self._present(source_rows[batch], queries, rows[batch])
            batch = batch[
                self._spare(
                    source_rows[batch],
                    source_matches,
                    1,
                    whole_ends=True,
                    shortest=min_matched,
                )
                >= 0
            ]
            query_matches = queries._present(rows[batch], self, source_rows[batch])
            is_candidate[batch] = (
                queries._spare(rows[batch], query_matches, 1, whole_ends=True) >= 0
            )
        return is_candidate

    def have_enough_words(
        self, queries: Regions, query_idx: np.ndarray, source_idx: np.ndarray
    ) -> np.ndarray:
        """Check whether each occurrence pair shares enough words for a passage across its left and right contexts."""
        search = self._search
        has_enough = np.zeros(len(query_idx), bool)
        pairs = queries.owners[query_idx] * len(self.docs) + self.owners[source_idx]
        order = np.argsort(pairs)
        group_starts, sizes = find_equal_runs(pairs[order])
        for batch in _split_into_batches(np.arange(len(group_starts))):
            pair_idx, members = expand_ranges(group_starts[batch], sizes[batch])
            members, (query_rows, source_rows) = order[members], np.divmod(
                pairs[order[group_starts[batch]]], len(self.docs)
            )
            query_matches = queries._present(query_rows, self, source_rows)
            source_matches = self._present(source_rows, queries, query_rows)
            counts = queries._common(
                query_matches, pair_idx, query_idx[members]
            ), self._common(source_matches, pair_idx, source_idx[members])
            has_enough[members] = np.minimum(*counts).sum(
                axis=0
            ) >= search.min_words - search.most_edits(search.min_words)
        return has_enough

    def _present(
        self, rows: np.ndarray, other: Regions, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the words in each row that also appear in the paired row of ``other``."""
        return other._vocabularies.take(
            other_rows[:, None] * _WORD_SLOTS + (self.words[rows] & _WORD_SLOTS - 1)
        )

    def _common(
        self, present: np.ndarray, pair_idx: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Count the ``present`` words within ``reach`` of each occurrence: those before it, and those from it onward."""
        search = self._search
        prefix_sums = np.zeros((len(present), self.words.shape[1] + 1), "i4")
        present.cumsum(axis=1, dtype="i4", out=prefix_sums[:, 1:])
        bounds = np.add.outer(
            [-search.reach, 0, search.seed_words + search.reach],
            self.columns[occurrences],
        )
        return np.diff(prefix_sums[pair_idx, bounds], axis=0)

    @cached_property
    def _vocabularies(self) -> np.ndarray:
        flags = np.zeros((len(self.docs), _WORD_SLOTS), bool)
        np.put_along_axis(flags, self.words & _WORD_SLOTS - 1, True, axis=1)
        flags[:, 0] = ((self.words != 0) & (self.words & _WORD_SLOTS - 1 == 0)).any(
            axis=1
        )
        return flags

    def _hopeful(self, queries: Regions, rows: np.ndarray) -> np.ndarray:
        """Keep the query rows that could contain a passage if a single source had all other documents' bigrams."""
        docs, slot_docs = self._pair_holders
        doc_codes = docs.searchsorted(queries.docs[rows], "right")
        query_codes = np.where(
            docs[doc_codes - 1] == queries.docs[rows], doc_codes, 0
        ).astype(slot_docs.dtype)
        source_codes = slot_docs[self._slots(queries, rows)]
        return rows[
            queries._spare(
                rows, (source_codes != 0) & (source_codes != query_codes[:, None]), 2
            )
            >= 0
        ]

    @cached_property
    def _pair_holders(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct documents, and each bigram hash slot's 1-based document index (``len(docs) + 1`` if shared)."""
        docs, doc_idx = np.unique(self.docs, return_inverse=True)
        slot_docs = np.zeros(
            len(self.docs) * _WORD_SLOTS, np.min_scalar_type(len(docs) + 1)
        )
        for rows in _split_into_batches(np.arange(len(self.docs))):
            slots = self._slots(self, rows)
            doc_codes = (doc_idx[rows, None] + 1).astype(slot_docs.dtype)
            previous = slot_docs[slots]
            slot_docs[slots] = doc_codes
            slot_docs[
                slots[
                    (slot_docs[slots] != doc_codes)
                    | ((previous != 0) & (previous != doc_codes))
                ]
            ] = (len(docs) + 1)
        return docs, slot_docs

    def _slots(self, queries: Regions, rows: np.ndarray) -> np.ndarray:
        """Return the hash slot of each bigram. A tile's slots are contiguous for CPU cache locality."""
        low, high = (
            self.tiles.searchsorted(queries.tiles[rows, None], side)
            for side in ("left", "right")
        )
        return low * _WORD_SLOTS + (
            queries._keys(rows, 2) * ((high - low) * _WORD_SLOTS) >> 32
        )

    def _sharing(
        self,
        queries: Regions,
        rows: np.ndarray,
        source_counts: np.ndarray,
        ngram_size: int,
    ) -> tuple[np.ndarray, list]:
        """Filter by n-gram overlap. Return a mask of the rows left unresolved, and candidate pairs for the rest."""
        if not len(rows):
            return np.zeros(0, bool), []
        tiles = np.unique(queries.tiles[rows])
        has_external_queries = queries is not self
        cache_keys = {(tile, has_external_queries) for tile in tiles.tolist()}
        if not cache_keys <= self._indexed.get(ngram_size, set()):
            self._indexed[ngram_size], self._indexes[ngram_size] = (
                cache_keys,
                self._index(tiles, ngram_size, has_external_queries),
            )
        (
            keys,
            posting_starts,
            counts,
            posting_rows,
            min_offsets,
            max_offsets,
        ), query_keys = self._indexes[ngram_size], queries._keys(rows, ngram_size)
        if not len(keys):
            return np.ones(len(rows), bool), []
        key_idx = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
        sizes = counts[key_idx] * (
            (keys[key_idx] == query_keys) & queries._within_text(rows, ngram_size)
        )
        # Treat frequent n-grams as present in every source row to avoid expanding their long posting lists.
        is_frequent = sizes > np.maximum(source_counts // 2, 16)[:, None]
        is_unresolved = (
            queries._spare(rows, is_frequent, ngram_size, whole_ends=ngram_size == 1)
            >= 0
        )
        min_hits = -ngram_size * queries._spare(rows, is_frequent, ngram_size)
        candidates = []
        sizes[is_frequent | is_unresolved[:, None]] = 0
        for batch_slice in iter_batch_slices(sizes.sum(axis=1)):
            flat_idx, hits = expand_ranges(
                posting_starts[key_idx[batch_slice]].ravel(), sizes[batch_slice].ravel()
            )
            query_idx, columns = np.divmod(
                flat_idx + batch_slice.start * query_keys.shape[1], query_keys.shape[1]
            )
            source_rows = posting_rows[hits]
            band = self._search.band
            in_band = (
                max_offsets[hits] + band >= columns - queries.last[rows][query_idx]
            )
            in_band &= (
                min_offsets[hits] - band <= columns - queries.first[rows][query_idx]
            )
            pairs = ((query_idx - batch_slice.start) * len(self.docs) + source_rows)[
                in_band
            ]
            columns = columns[in_band]
            pairs, columns = np.divmod(
                np.sort(pairs * query_keys.shape[1] + columns), query_keys.shape[1]
            )
            starts, hit_counts = find_equal_runs(pairs)
            query_idx, source_rows = np.divmod(
                pairs[starts] + batch_slice.start * len(self.docs), len(self.docs)
            )
            for batch in _split_into_batches(
                np.flatnonzero(hit_counts >= min_hits[query_idx])
            ):
                present, (pair_idx, hit_idx) = is_frequent[
                    query_idx[batch]
                ], expand_ranges(starts[batch], hit_counts[batch])
                present[pair_idx, columns[hit_idx]] = True
                batch = batch[
                    queries._spare(
                        rows[query_idx[batch]],
                        present,
                        ngram_size,
                        whole_ends=ngram_size == 1,
                    )
                    >= 0
                ]
                candidates.append(
                    rows[query_idx[batch]] * len(self.docs) + source_rows[batch]
                )
        return is_unresolved, candidates

    def _index(
        self, tiles: np.ndarray, ngram_size: int, has_external_queries: bool
    ) -> tuple:
        """Build an inverted n-gram index: the distinct keys, each posting list's start and size, and the postings.

        A posting is a row containing the key, with the key's minimum and maximum offset from any of the row's seeds.
        Without external queries, a bigram found in only one document cannot match and is skipped.
        """
        width, chunks = self.words.shape[1], []
        for rows in _split_into_batches(np.flatnonzero(np.isin(self.tiles, tiles))):
            keys, should_index = self._keys(rows, ngram_size), self._within_text(
                rows, ngram_size
            )
            is_repeat = (
                (keys[:, 1:] == keys[:, :-1])
                & should_index[:, 1:]
                & should_index[:, :-1]
            )
            should_index[:, 1:-1] &= ~(is_repeat[:, 1:] & is_repeat[:, :-1])
            if ngram_size == 2 and not has_external_queries:
                docs, slot_docs = self._pair_holders
                should_index &= slot_docs[self._slots(self, rows)] > len(docs)
            positions = rows[:, None] * width + np.arange(width - ngram_size + 1)
            chunks.append(
                keys[should_index].astype("u8") << 32
                | positions[should_index].view("u8")
            )
        entries, chunks = np.concatenate(chunks), None
        entries.sort()
        keys, (rows, columns) = (entries >> 32).astype("u4"), np.divmod(
            entries.astype("i4"), width
        )
        starts, sizes = find_equal_runs(keys, rows)
        keys, rows, first, last = (
            keys[starts],
            rows[starts],
            columns[starts],
            columns[starts + sizes - 1],
        )
        starts, sizes = (values.astype("i4") for values in find_equal_runs(keys))
        return (
            keys[starts],
            starts,
            sizes,
            rows,
            first - self.last[rows],
            last - self.first[rows],
        )

    def _keys(self, rows: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a 32-bit hash of each unigram or bigram, salted by tile."""
        words = self.words[rows]
        salt = mix64(self.tiles[rows, None].view("u8")).astype("u4")
        return (
            words if ngram_size == 1 else words[:, :-1] * _GOLDEN_RATIO + words[:, 1:]
        ) + salt

    def _within_text(self, rows: np.ndarray, ngram_size: int) -> np.ndarray:
        is_word = self.words[rows] != 0
        return is_word if ngram_size == 1 else is_word[:, :-1] & is_word[:, 1:]

    def _spare(
        self,
        rows: np.ndarray,
        present: np.ndarray,
        ngram_size: int,
        whole_ends: bool = False,
        shortest: int | None = None,
    ) -> np.ndarray:
        """Return each row's maximum unused edit budget for a passage through its seeds, given the ``present`` n-grams.

        An edit breaks at most ``ngram_size`` n-grams. With ``whole_ends``, the first and last n-gram must be present.
        The passage has at least ``shortest`` words, which defaults to ``min_words``.
        """
        search = self._search
        columns = np.arange(present.shape[1])
        scores = np.float32(search.edit_rate) - ~present * np.float32(1 / ngram_size)
        prefix_sums = scores.cumsum(axis=1)
        is_endpoint = self._within_text(rows, ngram_size)
        min_span = (shortest or search.min_words) - ngram_size
        if whole_ends:
            is_endpoint &= present
        start_sums = np.where(
            is_endpoint & (columns <= self.last[rows, None]),
            prefix_sums - scores,
            np.inf,
        )
        end_sums = np.where(
            is_endpoint
            & (columns >= self.first[rows, None] + search.seed_words - ngram_size),
            prefix_sums,
            -np.inf,
        )
        best_scores = (
            end_sums[:, min_span:]
            - np.minimum.accumulate(start_sums[:, :-min_span], axis=1)
        ).max(axis=1)
        return best_scores + search.edit_rate * (ngram_size - 1) + _ROUNDING_TOLERANCE


def _to_binary_array(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive rows into an Arrow binary array, with ``sizes[i]`` rows in value ``i``."""
    offsets = (np.append(0, sizes.cumsum()) * rows.shape[1] * rows.itemsize).astype(
        "i4"
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())],
    )


def _build_sort_keys(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Build a byte-string sort key from each integer prefix and the low byte of each of its words."""
    rows = np.hstack([prefixes.astype("u4")[:, None].view("u1"), words.astype("u1")])
    return rows.view(f"S{rows.shape[1]}").ravel()


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_LOT_ROWS, len(rows), _LOT_ROWS))
