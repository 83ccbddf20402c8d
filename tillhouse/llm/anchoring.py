"""Seed-and-extend alignment: an exact check for a shared passage around a seed found in two documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import TYPE_CHECKING

import numpy as np

from tillhouse.llm.chaining import Alignment
from tillhouse.llm.regions import LOT_PAIRS, Regions, iter_batch_slices
from tillhouse.llm.seeding import SEEDS_PER_CELL, find_equal_runs, expand_ranges
from tillhouse.llm.tasks import iter_chunks

if TYPE_CHECKING:
    from tillhouse.llm.passages import PassageSearchConfig

# Batch sizes: pairs per vectorised alignment, and regions per search (small tiles are combined up to this size).
_LOT, _LOT_REGIONS = 1024, 8192
# Counting shared words is cheap, so each round prefilters this many pairs for every pair it may align.
_SCREENED = 16
# Initial candidate limit per search, and the factor it grows by whenever a round finds no passage.
_LISTED = 16


def search_tiles(rows: Iterable[tuple], search: PassageSearchConfig) -> Iterator[tuple]:
    """Yield the passages that regions share with the source regions of their tile.

    Each row is a query-only flag followed by a :class:`Regions` row. Within a tile, query-only rows must
    come after the source rows.
    """
    buffered_rows = []
    for _, tile_rows in groupby(rows, itemgetter(1)):
        source_rows = []
        for is_query_only, group in groupby(tile_rows, itemgetter(0)):
            region_rows = (row[1:] for row in group)
            if not is_query_only:
                source_rows = list(region_rows)
            elif source_rows:
                source_rows, sources = [], Regions(source_rows, search)
                yield from _SearchBatch(sources, search).passages()
                for query_rows in iter_chunks(region_rows, _LOT_REGIONS, lambda _: 1):
                    yield from _SearchBatch(
                        sources, search, Regions(query_rows, search)
                    ).passages()
        buffered_rows += source_rows
        if len(buffered_rows) >= _LOT_REGIONS:
            buffered_rows, sources = [], Regions(buffered_rows, search)
            yield from _SearchBatch(sources, search).passages()
    if buffered_rows:
        yield from _SearchBatch(Regions(buffered_rows, search), search).passages()


class _CandidatePairs:
    """Sorted (query region, candidate source region) pairs, with ranges that expand into seed position pairs.

    When a search continues from the preceding word, sources that share that word have already been tried there.
    """

    def __init__(
        self,
        queries: Regions,
        sources: Regions,
        rows: np.ndarray,
        source_rows: np.ndarray,
    ):
        self._seekers = queries
        self._holders = sources
        self._rows = rows
        self._other_rows = source_rows
        self._keys = rows * len(sources.docs) + source_rows
        self._places_before = np.append(0, sources.sizes[source_rows].cumsum())
        self._is_tested, self._fits = np.zeros((2, len(rows)), bool)

    def ranges(self, positions: np.ndarray) -> np.ndarray:
        """Return each position's non-empty candidate ranges, one for earlier documents and one for later ones.

        Each column is (position, is_later, start, end).
        """
        queries = self._seekers
        query_pos = positions.repeat(2)
        is_later = np.tile([0, 1], len(positions))
        range_keys = 2 * self._rows + (
            self._holders.docs[self._other_rows] > queries.docs[self._rows]
        )
        boundaries = range_keys.searchsorted(np.arange(2 * len(queries.docs) + 1))
        starts, ends = (
            boundaries[2 * queries.owners[query_pos] + is_later + offset]
            for offset in (0, 1)
        )
        return np.stack([query_pos, is_later, starts, ends]).compress(
            starts < ends, axis=1
        )

    def weights(
        self, query_pos: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Estimate the number of pairs each query position forms with its candidate range."""
        position_counts = self._places_before[ends] - self._places_before[starts]
        return np.where(
            self._seekers.continues[query_pos], ends - starts, position_counts
        )

    def listed(
        self, query_pos: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all position pairs in each query position's range. Each region pair is checked once and cached."""
        queries, sources, (range_idx, pairs) = (
            self._seekers,
            self._holders,
            expand_ranges(starts, ends - starts),
        )
        untested = np.unique(pairs[~self._is_tested[pairs]])
        self._fits[untested] = sources.could_match(
            queries, self._rows[untested], self._other_rows[untested]
        )
        self._is_tested[untested], can_match = True, self._fits[pairs]
        return sources.same_seed(
            queries, query_pos[range_idx[can_match]], self._other_rows[pairs[can_match]]
        )

    def among(
        self,
        query_pos: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        source_pos: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Filter the given position pairs to those within their candidate range."""
        queries, sources = self._seekers, self._holders
        keys = (
            queries.owners[query_pos] * len(sources.docs) + sources.owners[source_pos]
        )
        valid_idx = np.flatnonzero(
            ~queries.continues[query_pos]
            | (queries.preceding[query_pos] != sources.preceding[source_pos])
        )
        valid_idx = valid_idx[
            self._keys[
                self._keys.searchsorted(keys[valid_idx]).clip(
                    starts[valid_idx], ends[valid_idx] - 1
                )
            ]
            == keys[valid_idx]
        ]
        return query_pos[valid_idx], source_pos[valid_idx]


class _SearchBatch:
    """A vectorised batch of searches, one per query document and seed.

    A search processes its positions in order, trying the sources in order for each. Once it finds a passage, it
    tries only sources whose exact match would extend it. A match in a later document does not count as coverage
    against earlier documents.
    """

    def __init__(
        self,
        sources: Regions,
        search: PassageSearchConfig,
        query_regions: Regions | None = None,
    ):
        queries = query_regions or sources
        self._seekers = queries
        self._holders = sources
        self._search = search
        run_starts, run_lengths = find_equal_runs(queries.tiles, queries.docs)
        self._numbers = (
            run_starts.repeat(run_lengths)[queries.owners] * SEEDS_PER_CELL
            + queries.seeds
        )
        self._reached = np.zeros((len(queries.docs) * SEEDS_PER_CELL, 2), int)
        self._order = np.argsort(self._numbers, kind="stable")
        self._ranks = np.argsort(self._order)

    def passages(self) -> Iterator[tuple]:
        for rows in iter_chunks(
            self._holders.partners(self._seekers),
            LOT_PAIRS,
            lambda pairs: len(pairs[0]),
        ):
            candidates = _CandidatePairs(
                self._seekers, self._holders, *map(np.concatenate, zip(*rows))
            )
            for query_pos, source_pos in self._untried(candidates):
                yield from self._in_turns(query_pos, source_pos)

    def _untried(self, candidates: _CandidatePairs) -> Iterator[np.ndarray]:
        """Yield batches of untried (query position, candidate source position) pairs that share a seed.

        A passage found in one batch makes most later pairs redundant, so each search takes a few candidates at a
        time and raises its limit while it finds nothing. For a position already inside a passage, only the source
        positions that could extend that passage are looked up.
        """
        queries, search = self._seekers, self._search
        ranges = candidates.ranges(self._order[queries.seeks[self._order]])
        limits = np.full(len(self._reached), _LISTED)
        while ranges.size:
            query_pos, is_later, starts, ends = ranges
            covered_words = self._settled_words(query_pos, is_later)
            is_uncovered = covered_words < search.seed_words
            is_near_end = ~is_uncovered & (
                covered_words < search.min_words + search.seed_words
            )
            lookup_starts = np.zeros_like(query_pos)
            sizes = (ends - starts) * is_uncovered
            matching_pos, lookup_starts[is_near_end], sizes[is_near_end] = (
                self._holders.reading_like(
                    queries, query_pos[is_near_end], covered_words[is_near_end] + 1
                )
            )

            (run_starts, run_lengths), offsets = (
                find_equal_runs(self._numbers[query_pos]),
                sizes.cumsum() - sizes,
            )
            search_ids = self._numbers[query_pos[run_starts]]
            selected_counts = np.clip(
                (offsets[run_starts] + limits[search_ids]).repeat(run_lengths)
                - offsets,
                0,
                sizes,
            )
            selected_ends = starts + selected_counts * is_uncovered
            lookup_counts = sizes * (is_near_end & (selected_counts > 0))
            previous_coverage = self._reached[search_ids]
            for batch in iter_batch_slices(
                candidates.weights(query_pos, starts, selected_ends) + lookup_counts
            ):
                range_idx, lookup_idx = expand_ranges(
                    lookup_starts[batch], lookup_counts[batch]
                )
                lookup_pairs = candidates.among(
                    query_pos[batch][range_idx],
                    starts[batch][range_idx],
                    ends[batch][range_idx],
                    matching_pos[lookup_idx],
                )
                yield np.hstack(
                    [
                        lookup_pairs,
                        candidates.listed(
                            query_pos[batch], starts[batch], selected_ends[batch]
                        ),
                    ]
                )

            limits[
                search_ids[(self._reached[search_ids] == previous_coverage).all(axis=1)]
            ] *= _LISTED
            ranges = np.stack([query_pos, is_later, selected_ends, ends]).compress(
                selected_ends - starts + lookup_counts < sizes, axis=1
            )

    def _in_turns(
        self, query_pos: np.ndarray, source_pos: np.ndarray
    ) -> Iterator[tuple]:
        """Align a few pairs per search in each round, raising the limit for searches that find no passage."""
        queries, sources = self._seekers, self._holders
        packed_pairs = np.sort(self._ranks[query_pos] << 32 | source_pos)
        query_pos = self._order[packed_pairs >> 32]
        source_pos = packed_pairs & 0xFFFFFFFF
        is_pending = np.ones(len(query_pos), bool)
        limits = np.ones(len(self._reached), int)
        started_idx = np.flatnonzero(self._reached[self._numbers[query_pos], 1])
        is_pending[started_idx] = self._outrunning(
            query_pos[started_idx], source_pos[started_idx]
        )
        while is_pending.any():
            query_pos = query_pos[is_pending]
            source_pos = source_pos[is_pending]
            run_starts, run_lengths = find_equal_runs(self._numbers[query_pos])
            search_ids = self._numbers[query_pos[run_starts]]
            is_pending = np.ones(len(query_pos), bool)
            run_idx, pair_idx = expand_ranges(
                run_starts, np.minimum(run_lengths, _SCREENED * limits[search_ids])
            )
            is_pending[pair_idx] = sources.have_enough_words(
                queries, query_pos[pair_idx], source_pos[pair_idx]
            )
            run_idx = run_idx[is_pending[pair_idx]]
            pair_idx = pair_idx[is_pending[pair_idx]]
            within_limit = (
                np.arange(len(pair_idx)) - run_idx.searchsorted(run_idx)
                < limits[search_ids[run_idx]]
            )
            run_idx = run_idx[within_limit]
            pair_idx = pair_idx[within_limit]
            has_match = np.zeros(len(run_starts), bool)
            for start in range(0, len(pair_idx), _LOT):
                batch = pair_idx[start : start + _LOT]
                alignments = _AlignmentBatch(
                    queries.outwards(query_pos[batch]),
                    sources.outwards(source_pos[batch]),
                    self._search,
                )
                is_pending[batch] = alignments.have_passage()
                for hit in np.flatnonzero(is_pending[batch]):
                    if not has_match[run_idx[start + hit]]:
                        has_match[run_idx[start + hit]], is_pending[batch[hit]] = (
                            True,
                            False,
                        )
                        yield self._settled(
                            query_pos[batch[hit]],
                            source_pos[batch[hit]],
                            alignments.best(hit),
                        )
            limits[search_ids] = np.where(
                has_match, 1, np.minimum(8 * limits[search_ids], _LOT)
            )
            recheck_idx = np.flatnonzero(is_pending & has_match.repeat(run_lengths))
            is_pending[recheck_idx] = self._outrunning(
                query_pos[recheck_idx], source_pos[recheck_idx]
            )

    def _settled(self, query_pos: int, source_pos: int, alignment: Alignment) -> tuple:
        """Update the search's coverage and return the passage as word offsets in both documents."""
        queries, sources = self._seekers, self._holders
        query_doc = queries.place_docs[query_pos]
        source_doc = sources.place_docs[source_pos]
        query_offset = queries.starts[query_pos]
        source_offset = sources.starts[source_pos]
        coverage = self._reached[
            self._numbers[query_pos], int(source_doc > query_doc) :
        ]
        np.maximum(coverage, query_offset + alignment.end, out=coverage)
        source_range = (
            source_offset + alignment.source_start,
            source_offset + alignment.source_end,
        )
        return (
            query_doc,
            query_offset + alignment.start,
            query_offset + alignment.end,
            source_doc,
            *source_range,
            alignment.edits,
        )

    def _settled_words(self, query_pos: np.ndarray, is_later: np.ndarray) -> np.ndarray:
        """Return how many words past each position its search has covered, against earlier or later documents."""
        return (
            self._reached.take(2 * self._numbers[query_pos] + is_later)
            - self._seekers.starts[query_pos]
        )

    def _outrunning(self, query_pos: np.ndarray, source_pos: np.ndarray) -> np.ndarray:
        """Check whether each exact match extends past the words already covered.

        Anything beyond ``min_words + seed_words`` is left to another search.
        """
        queries = self._seekers
        sources = self._holders
        search = self._search
        covered_words = self._settled_words(
            query_pos, sources.place_docs[source_pos] > queries.place_docs[query_pos]
        )
        extends_coverage = covered_words < search.seed_words
        lookahead = search.min_words + search.seed_words
        near_end_idx = np.flatnonzero(~extends_coverage & (covered_words < lookahead))
        next_words = queries.word_at(
            query_pos[near_end_idx], covered_words[near_end_idx]
        )
        near_end_idx = near_end_idx[
            (next_words != 0)
            & (
                next_words
                == sources.word_at(
                    source_pos[near_end_idx], covered_words[near_end_idx]
                )
            )
        ]
        for batch in np.split(near_end_idx, range(_LOT, len(near_end_idx), _LOT)):
            mismatches = queries.words_at(
                query_pos[batch], 0, lookahead
            ) != sources.words_at(source_pos[batch], 0, lookahead)
            extends_coverage[batch] = ~(
                mismatches & (np.arange(lookahead) < covered_words[batch, None])
            ).any(axis=1)
        return extends_coverage


class _AlignmentBatch:
    """Banded alignments of text pairs, extended in both directions from their seed.

    The first half of the columns holds each pair's words before the seed, and the second half the words after it.
    For each column prefix, stores the minimum edit distance to a source prefix that ends in the same word.
    """

    def __init__(
        self,
        query_words: np.ndarray,
        source_words: np.ndarray,
        search: PassageSearchConfig,
    ):
        band, columns, is_word = (
            search.band,
            np.arange(query_words.shape[1]),
            query_words != 0,
        )
        sentinel_cost = int(search.most_edits(2 * search.reach + search.seed_words)) + 1
        dtype = np.min_scalar_type(sentinel_cost + search.reach + 2 * band + 1)
        shifts = np.arange(-band, band + 1)
        costs = (
            np.where(shifts < 0, sentinel_cost, shifts)
            .astype(dtype)[:, None]
            .repeat(len(columns), axis=1)
        )
        edits, source_words = np.full(
            (len(query_words) + 1, len(columns)), sentinel_cost, dtype
        ), np.pad(source_words, ((band, band), (0, 0)))
        self._search, self._too_many, self._endings, edits[0] = (
            search,
            sentinel_cost,
            [],
            0,
        )
        gap_offsets = (band - shifts[:, None]).astype(dtype)
        scan_steps = [1 << power for power in range((2 * band).bit_length())]
        for length in range(1, len(edits)):
            if length % 8 == 1:
                is_active = (query_words[0] != 0) & (costs.min(axis=0) <= band)
                costs[:, ~is_active] = sentinel_cost
                if not is_active.any():
                    break
                if 4 * np.count_nonzero(is_active) < 3 * len(is_active):
                    query_words, source_words, costs, columns = (
                        array.compress(is_active, -1)
                        for array in (query_words, source_words, costs, columns)
                    )
            mismatches = (
                (source_words[: len(shifts)] != query_words[0])
                .view("u1")
                .astype(dtype, copy=False)
            )
            match_costs = costs | -mismatches
            edits[length, columns] = match_costs.min(axis=0)
            self._endings.append((columns, match_costs))
            deletion_costs, costs = costs[1:] + 1, costs + mismatches
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            costs += gap_offsets
            for step in scan_steps:
                costs[step:] = np.minimum(costs[step:], costs[:-step])
            costs -= gap_offsets
            query_words, source_words = query_words[1:], source_words[1:]
        edits[1:][~is_word] = sentinel_cost
        self._sides = np.hsplit(edits[: length + 1], 2)

    def have_passage(self) -> np.ndarray:
        """Check for each pair whether the seed can be extended left and right into a valid passage."""
        search = self._search
        lengths = np.arange(len(self._sides[0]))
        left_scores, right_scores = (
            search.edit_rate * lengths[:, None] - side for side in self._sides
        )
        min_right_lengths = np.maximum(
            search.min_words - search.seed_words - lengths, 0
        )
        is_feasible = min_right_lengths < len(right_scores)
        best_right_scores = np.maximum.accumulate(right_scores[::-1])[::-1]
        return (
            left_scores[is_feasible] + best_right_scores[min_right_lengths[is_feasible]]
            >= -search.edit_rate * search.seed_words
        ).any(axis=0)

    def best(self, pair_idx: int) -> Alignment:
        """Return a pair's highest-scoring passage, with offsets relative to the seed. The pair must have one."""
        search, (left_edits, right_edits) = self._search, (
            side[:, pair_idx].astype(int) for side in self._sides
        )
        left_lengths = self._furthest(left_edits)
        right_lengths = self._furthest(right_edits)
        lengths = np.add.outer(left_lengths, right_lengths) + search.seed_words
        edits = np.add.outer(left_edits[left_lengths], right_edits[right_lengths])
        is_valid = (lengths >= search.min_words) & (edits <= search.most_edits(lengths))
        left, right = divmod(
            np.where(is_valid, search.edit_rate * lengths - edits, -1).argmax(),
            len(right_lengths),
        )
        left = left_lengths[left]
        right = right_lengths[right]
        seed_words = search.seed_words
        num_pairs = self._sides[0].shape[1]
        source_left = self._source_length(pair_idx, left)
        source_right = self._source_length(num_pairs + pair_idx, right)
        return Alignment(
            *map(
                int,
                (
                    -left,
                    seed_words + right,
                    -source_left,
                    seed_words + source_right,
                    left_edits[left] + right_edits[right],
                ),
            )
        )

    def _furthest(self, edits: np.ndarray) -> np.ndarray:
        """Return the prefix lengths with fewer edits than every longer prefix; only these can be optimal."""
        return np.flatnonzero(
            edits < np.minimum.accumulate(np.append(edits, self._too_many)[:0:-1])[::-1]
        )

    def _source_length(self, column: int, length: int) -> int:
        if not length:
            return 0
        columns, match_costs = self._endings[length - 1]
        return (
            length
            + match_costs[:, columns.searchsorted(column)].argmin()
            - self._search.band
        )
