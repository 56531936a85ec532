"""Score texts for toxicity after reversing the obfuscation used to evade word filters.

The features (``cues``) are words and prefixes that are significantly more frequent in toxic examples. They are
weighted by logistic regression. Weights are non-negative, so padding an insult with benign text cannot hide it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, pmod, when, xxhash64

from sectorpulse.functions.numbers import sum_columns
from sectorpulse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    select_document_texts,
    expand_ranges,
    get_list_offsets,
    map_batches,
    map_texts,
    slice_by_bytes,
)
from sectorpulse.llm.deobfuscation import (
    MAX_CHUNK_BYTES,
    SpellingModel,
    train_spelling_model,
)
from sectorpulse.scratch import materialize

# A cue's value is its peak count in a sliding window, so chance occurrences in a long text don't accumulate.
_PASSAGE_WORDS = 200
# Prefixes of these lengths cover inflections that are missing from the training data.
_STEM_LENGTHS = range(4, 11)
# Feature selection thresholds: the minimum toxicity odds ratio and the minimum log-likelihood ratio against chance.
_MIN_ODDS_RATIO, _MIN_EVIDENCE = 4.0, 7.5
# Cap each cue's count per example, so that a single example cannot get it selected.
_MAX_REPEATS = 3
# Prefixes have a higher L1 penalty than whole words, so they get weight only when several inflections support them.
_WORD_LASSO = 0.1
_STEM_LASSO = 0.5
_RIDGE = 0.05
_FITTING_STEPS = 600
# Labels often come from reports and over-represent toxicity. Cap the intercept so texts without cues aren't flagged.
_MAX_BASELINE_ODDS = 0.25

_ASCII_PUNCTUATION = bytes(value for value in range(128) if not chr(value).isalnum())
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    _ASCII_PUNCTUATION, b" " * len(_ASCII_PUNCTUATION)
)
_UNICODE_PUNCTUATION = "‘’‚“”„«»…–—¡¿。、，！？"

_FREQUENCY_SCHEMA = pa.schema(
    [("cue", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]
)
_EXAMPLE_SCHEMA = pa.schema(
    [
        ("toxic", pa.bool_()),
        ("cues", pa.list_(pa.int32())),
        ("values", pa.list_(pa.float32())),
    ]
)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over ``cues``, with a ``spelling`` model to deobfuscate texts before scoring."""

    spelling: SpellingModel
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score like texts without cues."""
        return map_texts(text, self.score_batch, pa.float64(), MAX_CHUNK_BYTES)

    def score_batch(self, texts: pa.Array) -> np.ndarray:
        """Deobfuscate and score an in-memory batch of texts."""
        row_idx, cue_idx, values = _build_feature_matrix(
            self.spelling.restore(texts), self.cues
        )
        return _sigmoid(
            self.bias + np.bincount(row_idx, self.weights[cue_idx] * values, len(texts))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    max_cues: int = 4096,
) -> ToxicityModel:
    """Train the spelling model on every ``text`` and the toxicity classifier on the labelled documents.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). The classifier is fitted on a deterministic sample of
    at most ``examples_per_class`` ids per class, and has at most ``max_cues`` weights. Null ids and labels are
    ignored. Texts are deduplicated and count as toxic if any copy is labelled toxic. With no toxic examples, every
    text scores 0. A text without cues scores at most 0.2, even if all examples are toxic.
    """
    spelling = train_spelling_model(docs)
    sampled_labels, clean_weight = _sample_labels(labels, examples_per_class)
    labelled = select_document_texts(docs).join(broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = materialize(
        deduplicated.withColumn("text", spelling.restored(col("text"))), "examples"
    )
    cues = _select_features(examples, max_cues)
    featurized = map_batches(
        examples, partial(_featurize_batches, cues), _EXAMPLE_SCHEMA
    ).toArrow()
    l1_penalty = np.where(pc.ends_with(cues, " "), _WORD_LASSO, _STEM_LASSO)
    return ToxicityModel(
        spelling, cues, *_fit_logistic(featurized, l1_penalty, clean_weight)
    )


def _sample_labels(
    labels: DataFrame, examples_per_class: int
) -> tuple[DataFrame, float]:
    """Return a stratified sample of labels and the clean-class weight that restores the original class balance."""
    valid = labels.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(toxic AS int) = 1 AS toxic"
    ).dropna()
    totals = dict(valid.groupBy("toxic").count().collect())
    id_hash = xxhash64("doc_id")
    toxic, clean = (
        valid.filter(
            (col("toxic") == label)
            & (pmod(id_hash, lit(totals.get(label, 1))) < examples_per_class)
        )
        .orderBy(id_hash)
        .limit(examples_per_class)
        for label in (True, False)
    )
    return toxic.union(clean), max(totals.get(False, 0), examples_per_class) / max(
        totals.get(True, 0), examples_per_class
    )


def _select_features(examples: DataFrame, max_cues: int) -> pa.Array:
    counts = (
        map_batches(examples, _count_frequencies, _FREQUENCY_SCHEMA)
        .groupBy("cue")
        .agg(*sum_columns("toxic", "clean"))
    )
    frequencies = materialize(counts, "cue-frequencies")
    toxic, clean = col("toxic"), col("clean")
    # Long texts contain more of every term, so the base rate is computed over occurrences rather than examples.
    base_rate = (
        frequencies.agg((F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2)).first()[0]
        or 0.5
    )
    log_likelihood_ratio = sum(
        when(
            observed > 0, observed * log(observed / (toxic + clean) / expected_rate)
        ).otherwise(0)
        for observed, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    meets_odds_ratio = toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * clean * base_rate
    selected = frequencies.filter(
        meets_odds_ratio & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return pa.array(
        [
            row.cue
            for row in selected.orderBy(log_likelihood_ratio.desc(), "cue").take(
                max_cues
            )
        ],
        pa.string(),
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and vocabulary index, and the lowercased vocabulary with punctuation stripped."""
    normalized = [
        text.lower().encode().translate(_PUNCTUATION_TO_SPACES)
        for text in texts.to_pylist()
    ]
    word_lists = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
    words = word_lists.flatten().dictionary_encode()
    row_idx = np.repeat(np.arange(len(texts)), np.diff(get_list_offsets(word_lists)))
    return (
        row_idx,
        words.indices.to_numpy(),
        pc.utf8_trim(words.dictionary, _UNICODE_PUNCTUATION),
    )


def _generate_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words with a trailing space, then their prefixes by length; null where a word is too short."""
    lengths = pc.utf8_length(words)
    yield pc.if_else(
        pc.greater(lengths, 0), pc.binary_join_element_wise(words, "", " "), None
    )
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )


def _count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Count the occurrences of each word form in toxic and clean examples, capped per example."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], MAX_CHUNK_BYTES):
            is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)
            row_idx, word_idx, vocab = _tokenize_words(batch["text"][rows])
            for forms in _generate_word_forms(vocab):
                cues = forms.unique().drop_null()
                example_idx, cue_idx, peaks = _count_peak_occurrences(
                    row_idx, np.arange(len(row_idx)), word_idx, forms, cues
                )
                capped_counts, toxic = (
                    np.minimum(peaks, _MAX_REPEATS),
                    is_toxic[example_idx],
                )
                yield [
                    cues,
                    *(
                        np.bincount(cue_idx, capped_counts * mask).astype(np.int64)
                        for mask in (toxic, ~toxic)
                    ),
                ]


def _count_peak_occurrences(
    row_idx: np.ndarray,
    positions: np.ndarray,
    word_idx: np.ndarray,
    forms: pa.Array,
    cues: pa.Array,
) -> tuple:
    """Return the row index, cue index and peak sliding-window count for each (row, cue) pair that occurs."""
    cue_idx = pc.index_in(forms, cues).fill_null(-1).to_numpy()[word_idx]
    hits = np.flatnonzero(cue_idx >= 0)
    pairs, pair_idx, counts = np.unique(
        row_idx[hits] << 32 | cue_idx[hits], return_inverse=True, return_counts=True
    )
    sorted_keys = np.sort(pair_idx << 32 | positions[hits])
    window_counts = np.searchsorted(
        sorted_keys, sorted_keys + _PASSAGE_WORDS
    ) - np.arange(len(sorted_keys))
    return (
        pairs >> 32,
        pairs.astype(np.int32),
        np.maximum.reduceat(window_counts, lengths_to_offsets(counts)[:-1]),
    )


def _build_feature_matrix(texts: pa.Array, cues: pa.Array) -> tuple[np.ndarray, ...]:
    """Build a sparse text-by-cue matrix in COO format: row indices, column indices and values."""
    row_idx, word_idx, vocab = _tokenize_words(texts)
    # Prefilter to the few words that share a prefix with a cue.
    prefixes = (
        pc.utf8_slice_codeunits(terms, 0, _STEM_LENGTHS[0])
        for terms in (vocab, pc.ascii_rtrim(cues, " "))
    )
    mask = np.asarray(pc.is_in(*prefixes))
    positions = np.flatnonzero(mask[word_idx])
    row_idx, word_idx = row_idx[positions], (np.cumsum(mask) - 1)[word_idx[positions]]
    hits = [
        _count_peak_occurrences(row_idx, positions, word_idx, forms, cues)
        for forms in _generate_word_forms(vocab.filter(mask))
    ]
    row_idx, cue_idx, counts = map(np.concatenate, zip(*hits, strict=True))
    order = np.argsort(row_idx, kind="stable")
    return row_idx[order], cue_idx[order], counts[order].astype(np.float32)


def _featurize_batches(
    cues: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], MAX_CHUNK_BYTES):
            row_idx, cue_idx, values = _build_feature_matrix(batch["text"][rows], cues)
            offsets = lengths_to_offsets(
                np.bincount(row_idx, minlength=rows.stop - rows.start)
            )
            yield [
                batch["toxic"][rows],
                to_list_array(cue_idx, offsets),
                to_list_array(values, offsets),
            ]


def _fit_logistic(
    examples: pa.Table, l1_penalty: np.ndarray, clean_weight: float
) -> tuple[np.ndarray, float]:
    """Fit a non-negative elastic net logistic regression by projected gradient descent with adaptive step sizes."""
    labels = examples["toxic"].to_numpy(zero_copy_only=False)
    num_cues = len(l1_penalty)
    if not labels.any():
        return np.zeros(num_cues), -np.inf
    row_idx, _ = expand_ranges(0, pc.list_value_length(examples["cues"]).to_numpy())
    cue_idx, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cues", "values")
    )
    sample_weight = np.where(labels, 1, clean_weight)
    weights = np.zeros(num_cues + 1)
    mean_sq_grad = np.zeros(num_cues + 1)
    for step in range(_FITTING_STEPS):
        error = sample_weight * (
            _sigmoid(
                weights[-1]
                + np.bincount(row_idx, weights[cue_idx] * values, len(labels))
            )
            - labels
        )
        grad = np.append(
            np.bincount(cue_idx, error[row_idx] * values, num_cues)
            + l1_penalty
            + _RIDGE * weights[:-1],
            error.sum(),
        )
        mean_sq_grad = 0.9 * mean_sq_grad + 0.1 * grad**2
        weights -= (
            0.1 * (1 - step / _FITTING_STEPS) * grad / (np.sqrt(mean_sq_grad) + 1e-3)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], min(weights[-1], np.log(_MAX_BASELINE_ODDS))


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))
