"""Compression-based toxicity classifier that compares how well two zstandard dictionaries compress word windows.

Toxic documents consist mostly of ordinary words, so dictionaries trained on whole documents are nearly
identical. They are trained contrastively instead: one contains the windows that are far more frequent in
toxic text, the other the most frequent windows in ordinary (non-toxic) text. A window is flagged when the
toxic dictionary's relative compression savings reach a threshold. The threshold, and the logistic regression
that maps flagged windows to a probability, are calibrated on held-out documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from heapq import nlargest
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import text_bytes
from tillhouse.llm.hashing import rolling_hashes, tokenize_rows
from tillhouse.llm.tasks import set_default_arrow_batch_size

REJECT_THRESHOLD = 0.3

_WORD = re.compile(r"\w{1,24}")
# Appended to every window, both when scoring and in the dictionaries, so an exact entry compresses to a single match.
_ENTRY_TERMINATOR = bytes(range(1, 17))
_THRESHOLDS = (0.25, 0.5, 0.75, 1.0)
_NUM_FOLDS = 4
# A window counts as toxic if its log-likelihood ratio for being _CONTRAST times as frequent in toxic text exceeds _EVIDENCE.
_CONTRAST, _EVIDENCE = 100, 7.0
_STEM_CONTRAST = 10
_STEM_EVIDENCE = 14.0
_STEM_CHARS = 4
_WINDOW_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and their calibration parameters. Model size is independent of corpus size."""

    toxic: bytes
    ordinary: bytes
    window_words: int
    threshold: float
    weights: tuple[float, ...]

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is toxic. Null and wordless texts score as having no flagged windows."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            savings = _CompressionSavings(self.toxic, self.ordinary)
            for texts in batches:
                doc_windows = (
                    _sliding_word_windows(text.as_py(), self.window_words)
                    for text in texts
                )
                features = [
                    _extract_features(savings.of(windows), self.threshold)
                    for windows in doc_windows
                ]
                yield pa.array(
                    _sigmoid(
                        np.reshape(features, (-1, len(self.weights))) @ self.weights
                    )
                )

        return toxicity(text_bytes(column))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    window_words: int = 1,
    dictionary_bytes: int = 1 << 16,
    sample_documents: int = 4000,
    sample_text_bytes: int = 1 << 14,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a hash-based sample of at most ``sample_documents`` per class, excluding near-duplicates and
    texts over ``sample_text_bytes``. The class prior is computed from all labels. Label rows containing a null
    are ignored, and a document with conflicting labels is treated as toxic. If either class has no examples,
    every text scores approximately the fraction of toxic labels, which is 0 when there are none.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = doc_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    sample = _deduplicate_sample(
        _sample_per_class(docs, doc_labels, sample_documents, sample_text_bytes)
    )
    examples = [
        (toxic, _sliding_word_windows(text, window_words))
        for toxic, text in sorted(sample, key=lambda row: row[0])
    ]
    return _fit(examples, prior, window_words, dictionary_bytes)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, reject_threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``reject_threshold``, preserving all columns. A score depends only on the row's text."""
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score() < reject_threshold)


class _CompressionSavings(dict):
    """Per-window cache of the fraction of bytes saved by using the toxic dictionary instead of the ordinary one.

    The value is 1 for a window in the toxic dictionary. Fixed frame overhead is excluded.
    Results are cached because windows repeat.
    """

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self._toxic = _make_compressor(toxic)
        self._ordinary = _make_compressor(ordinary)
        lengths = sorted(
            len(self._toxic(entry + _ENTRY_TERMINATOR))
            for entry in toxic.split(_ENTRY_TERMINATOR)
        )
        self._frame = lengths[len(lengths) * 3 // 4]

    def of(self, windows: Sequence[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, windows), np.float32, len(windows))

    def __missing__(self, window: str) -> float:
        if len(self) >= _WINDOW_CACHE_SIZE:
            self.clear()
        entry = _encode_entry(window)
        ordinary_size = len(self._ordinary(entry))
        self[window] = saving = (ordinary_size - len(self._toxic(entry))) / max(
            ordinary_size - self._frame, 3
        )
        return saving


def _sliding_word_windows(text: bytes, size: int) -> list[str]:
    words = _WORD.findall(text.decode(errors="replace").lower())
    if size == 1 or not words:
        return words
    return [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    ]


def _encode_entry(window: str) -> bytes:
    return b" " + window.encode() + _ENTRY_TERMINATOR


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=64,
        dict_size=len(content),
        min_match=4,
        search_log=6,
        write_content_size=0,
        write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _log_likelihood_ratios(
    toxic_counts: Counter, ordinary_counts: Counter, contrast: float
) -> dict[str, float]:
    """Compute each key's log-likelihood ratio of being ``contrast`` times as frequent in toxic text vs. equally frequent."""
    p_null = (toxic_counts.total() + 1) / (
        toxic_counts.total() + ordinary_counts.total() + 2
    )
    p_alt = contrast * p_null / (contrast * p_null + 1 - p_null)
    toxic_weight = log(p_alt / p_null)
    ordinary_weight = log((1 - p_null) / (1 - p_alt))
    return {
        key: count * toxic_weight - ordinary_counts[key] * ordinary_weight
        for key, count in toxic_counts.items()
    }


def _count_by_stem(counts: Counter) -> Counter:
    stem_counts = Counter()
    for window, count in counts.items():
        stem_counts[window[:_STEM_CHARS]] += count
    return stem_counts


def _train_dictionaries(
    toxic_counts: Counter, ordinary_counts: Counter, max_bytes: int
) -> tuple[bytes, bytes]:
    """Build the toxic and ordinary dictionaries from per-class document frequencies.

    The first contains the windows most indicative of toxic text, the second the most frequent remaining ones.
    A rare window qualifies with a lower log-likelihood ratio if its stem is indicative of toxic text.
    """
    window_llrs = _log_likelihood_ratios(toxic_counts, ordinary_counts, _CONTRAST)
    stem_llrs = _log_likelihood_ratios(
        _count_by_stem(toxic_counts), _count_by_stem(ordinary_counts), _STEM_CONTRAST
    )
    candidates = sorted(
        ((llr, window) for window, llr in window_llrs.items() if llr > 0), reverse=True
    )
    toxic_windows = dict.fromkeys(
        window
        for llr, window in candidates
        if llr > _EVIDENCE or stem_llrs[window[:_STEM_CHARS]] > _STEM_EVIDENCE
    )
    remaining = (
        (count, window)
        for window, count in ordinary_counts.items()
        if window not in toxic_windows
    )
    ordinary_windows = [
        window for _, window in nlargest(max_bytes // len(_ENTRY_TERMINATOR), remaining)
    ]
    return tuple(
        (_ENTRY_TERMINATOR + b"".join(map(_encode_entry, windows)))[:max_bytes]
        for windows in (toxic_windows, ordinary_windows)
    )


def _fit(
    examples: list[tuple[bool, list[str]]],
    prior: float,
    window_words: int,
    dictionary_bytes: int,
) -> ToxicityModel:
    toxic = np.array([label for label, _ in examples], bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(
            _ENTRY_TERMINATOR,
            _ENTRY_TERMINATOR,
            window_words,
            1.0,
            (log((prior + 1e-9) / (1 - prior + 1e-9)), 0, 0, 0),
        )

    def count_doc_frequencies(
        subset: list[tuple[bool, list[str]]],
    ) -> tuple[Counter, Counter]:
        counters = Counter(), Counter()
        for label, windows in subset:
            counters[not label].update(set(windows))
        return counters

    total_counts = count_doc_frequencies(examples)
    held_out_savings = [None] * len(examples)
    for fold in range(_NUM_FOLDS):
        held_out = examples[fold::_NUM_FOLDS]
        train_counts = [
            total - fold_counts
            for total, fold_counts in zip(total_counts, count_doc_frequencies(held_out))
        ]
        savings = _CompressionSavings(
            *_train_dictionaries(*train_counts, dictionary_bytes)
        )
        held_out_savings[fold::_NUM_FOLDS] = [
            savings.of(windows) for _, windows in held_out
        ]
    sample_weights = np.where(
        toxic, prior / toxic.mean(), (1 - prior) / (1 - toxic.mean())
    )
    _, weights, threshold = min(
        (
            *_fit_logistic_regression(
                np.array([_extract_features(x, threshold) for x in held_out_savings]),
                toxic,
                sample_weights,
            ),
            threshold,
        )
        for threshold in _THRESHOLDS
    )
    return ToxicityModel(
        *_train_dictionaries(*total_counts, dictionary_bytes),
        window_words,
        threshold,
        weights,
    )


def _extract_features(
    savings: np.ndarray, threshold: float
) -> tuple[float, float, float, float]:
    """Return the intercept term and the presence, log count and log density of flagged windows."""
    num_flagged = int(np.count_nonzero(savings >= threshold))
    return (
        1.0,
        float(num_flagged > 0),
        log(1 + num_flagged),
        log(1 + 1000 * num_flagged / (len(savings) + 10)),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression with a small L2 penalty using Newton's method, and return its loss and weights."""
    ridge = 0.1 * np.eye(features.shape[1])
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * sample_weights * predicted * (1 - predicted)
        ) @ features + ridge
        weights -= np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (predicted - toxic)) + ridge @ weights,
        )
    loss = sample_weights @ np.logaddexp(
        0, np.where(toxic, -1, 1) * (features @ weights)
    )
    return float(loss), tuple(weights.tolist())


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int, max_text_bytes: int
) -> list[tuple[bool, bytes]]:
    toxic_df, ordinary_df = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (True, False)
    )
    texts_df = docs.select("doc_id", text_bytes().alias("text")).filter(
        F.length("text") <= max_text_bytes
    )
    sampled_df = texts_df.join(
        F.broadcast(toxic_df.union(ordinary_df)), "doc_id"
    ).select("toxic", "text")
    shuffled_df = sampled_df.orderBy(F.xxhash64("toxic", "text")).limit(
        2 * max_per_class
    )
    return [(row.toxic, bytes(row.text)) for row in shuffled_df.collect()]


def _deduplicate_sample(
    sample: list[tuple[bool, bytes]],
) -> Iterator[tuple[bool, bytes]]:
    """Drop near-duplicates using a bottom-k sketch of shingle hashes.

    Duplicates of a toxic document would otherwise make all of its rare words look toxic.
    """
    seen = set()
    for toxic, text, words in tokenize_rows(
        (toxic, text, text) for toxic, text in sample
    ):
        sketch = set(np.sort(rolling_hashes(words.hashes, 5))[:16].tolist())
        if 2 * len(sketch & seen) <= len(sketch):
            yield toxic, text
        seen |= sketch
