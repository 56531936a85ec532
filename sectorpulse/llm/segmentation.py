"""Encode and decode with a SentencePiece model, and sample distinct segmentations for subword regularisation.

Adding Gumbel noise to the log probability of every segmentation and taking the top k is equivalent to sampling without
replacement. A* search finds the top k without enumerating the rest (Maddison et al., NeurIPS 2014): its agenda is a
priority queue of branches (sets of paths), each keyed by its maximum perturbed score. The best path of a branch is a
sample from it, and the remaining paths are partitioned into one sub-branch per point at which they can diverge from
that path. The top score left on the agenda at the end gives the inclusion probabilities (Kool et al., ICML 2019).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from sectorpulse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    select_document_texts,
    map_batches,
    map_texts,
    slice_by_bytes,
)
from sectorpulse.llm.piece_lattice import Lattice, Vocabulary

_MAX_CHUNK_BYTES = 2**20
_HORIZON = 192
# Upper bound on any Gumbel variate generated from a double.
_MAX_NOISE = 45.0

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SAMPLE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("sample", pa.int32()),
        ("ids", _TOKEN_IDS_TYPE),
        ("log_prob", pa.float64()),
        ("log_inclusion", pa.float64()),
        ("lossless", pa.bool_()),
    ]
)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids using the model's default segmentation. Null text is treated as empty."""
    processor = vocabulary.processor
    return map_texts(
        text,
        lambda texts: processor.encode(texts.to_pylist(), num_threads=1),
        _TOKEN_IDS_TYPE,
        _MAX_CHUNK_BYTES,
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text. A null list is treated as empty; null or out-of-range ids map to the unknown piece."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(vocabulary.decode(id_lists), pa.string())

    return arrow_udf(decode_batch, "string")(ids.cast("array<bigint>"))


def sample_segmentations(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full ``text``, or all of them if it has fewer.

    A smaller ``alpha`` makes rare segmentations more likely. Returns ``doc_id``, a zero-based ``sample`` index,
    ``ids``, the segmentation's ``log_prob``, its log inclusion probability (``log_inclusion``), and whether it decodes
    back to the original text (``lossless``). Weighting samples by ``exp(log_prob - log_inclusion)`` gives an unbiased
    estimate of an expectation over all segmentations.

    Sampling is deterministic given ``doc_id``, the text and ``seed``, so duplicate rows and task retries produce the
    same samples. A null id is a valid key. Null or empty text has a single segmentation with no token ids.
    """
    if samples < 1:
        raise ValueError(f"At least one sample is needed, got {samples}")
    keyed_df = select_document_texts(docs_df).withColumn(
        "key", xxhash64("doc_id", lit(seed))
    )
    return map_batches(
        keyed_df, partial(_sample_batches, vocabulary, samples, alpha), _SAMPLE_SCHEMA
    )


def sample_batch(
    vocabulary: Vocabulary, samples: int, alpha: float, rows: pa.RecordBatch
) -> list:
    """Return the sample columns for a batch. The per-row searches run in lockstep, one segmentation at a time."""
    texts = rows["text"].to_pylist()
    lattice = Lattice(vocabulary, texts, alpha)
    lengths = np.diff(lattice.text_bounds).tolist()
    searches = [
        _AStarSearch(lattice, *row)
        for row in zip(rows["key"].to_pylist(), lengths, strict=True)
    ]
    for remaining_samples in range(samples, 0, -1):
        prefix_lengths, states = np.array([search.open_best() for search in searches]).T
        draws = np.concatenate(
            [search.random.random(search.length) for search in searches]
        )
        for search, tail in zip(
            searches, lattice.complete(prefix_lengths, states, draws), strict=True
        ):
            search.emit(tail, remaining_samples)

    results = [
        (row_index, *result)
        for row_index, search in enumerate(searches)
        for result in search.results()
    ]
    row_indices, sample_indices, paths, log_prob, margin = zip(*results, strict=True)
    pieces = [vocabulary.with_fallback(lattice.piece[path]) for path in paths]
    ids = to_list_array(
        np.concatenate(pieces),
        lengths_to_offsets([len(piece_ids) for piece_ids in pieces]),
    )
    # Far below the threshold, the inclusion probability reduces to exp(margin).
    log_inclusion = np.minimum(
        margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )
    lossless = [
        decoded == texts[row_index]
        for row_index, decoded in zip(row_indices, vocabulary.decode(ids), strict=True)
    ]
    return [
        rows["doc_id"].take(np.array(row_indices)),
        sample_indices,
        ids,
        log_prob,
        log_inclusion,
        lossless,
    ]


def _sample_batches(
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _MAX_CHUNK_BYTES):
            yield sample_batch(vocabulary, samples, alpha, batch[row_slice])


@dataclass(order=True)
class _SearchBranch:
    """The set of paths with prefix ``head`` that continue from ``state`` along any edge not in ``excluded``."""

    negated_score: float
    head: np.ndarray = field(compare=False)
    state: int = field(compare=False)
    excluded: tuple[int, ...] = field(compare=False)


class _AStarSearch:
    """Gumbel-perturbed A* search over the segmentations of one text."""

    def __init__(self, lattice: Lattice, key: int, length: int) -> None:
        self.lattice, self.length = lattice, length
        self.random = np.random.default_rng(key % 2**64)
        self.agenda = [
            _SearchBranch(-self.random.gumbel(), np.zeros(0, np.intp), 0, ())
        ]
        self.found: list[tuple[np.ndarray, float]] = []
        self.branch: _SearchBranch | None = None
        self.head = self.agenda[0].head

    def open_best(self) -> tuple[int, int]:
        """Pop the best branch from the agenda; return its prefix length in characters and the state after it."""
        self.branch = branch = heapq.heappop(self.agenda) if self.agenda else None
        if branch is None:
            return self.length, 0
        if not branch.excluded:
            return 0, 0
        candidates = self._options(branch)
        edge = candidates[
            np.argmax(
                self.lattice.log_prob[candidates]
                + self.random.gumbel(size=len(candidates))
            )
        ]
        branch.excluded += (edge,)
        self.head = np.append(branch.head, edge)
        return self.lattice.span[self.head].sum(), self.lattice.target[edge]

    def emit(self, tail: np.ndarray, remaining_samples: int) -> None:
        """Record the current branch's best path, and enqueue the top ``remaining_samples`` other sub-branches."""
        lattice, branch = self.lattice, self.branch
        if branch is None:
            return
        path = np.concatenate([self.head, tail])
        fork_index = len(branch.head)
        log_probs = lattice.log_prob[path]
        self.found.append((path, log_probs.sum()))
        neg_scores = self._negated_scores(path, log_probs, fork_index + _HORIZON)
        # Paths that diverge only beyond the horizon usually have too little total probability to be worth expanding.
        if (
            np.count_nonzero(
                neg_scores < -log_probs[: fork_index + _HORIZON].sum() - _MAX_NOISE
            )
            < remaining_samples
        ):
            neg_scores = np.append(
                neg_scores,
                self._negated_scores(path, log_probs, len(path))[len(neg_scores) :],
            )
        for _ in range(min(remaining_samples, len(neg_scores))):
            step = neg_scores.argmin()
            if neg_scores[step] == np.inf:
                break
            edge = path[fork_index + step]
            excluded = (*branch.excluded, edge) if step == 0 else (edge,)
            # Truncate the sub-branch's Gumbel score at the path's score, which was the maximum of the parent branch.
            truncated_score = np.logaddexp(branch.negated_score, neg_scores[step])
            heapq.heappush(
                self.agenda,
                _SearchBranch(
                    truncated_score,
                    path[: fork_index + step],
                    lattice.source[edge],
                    excluded,
                ),
            )
            neg_scores[step] = np.inf

    def results(self) -> Iterator[tuple[int, np.ndarray, float, float]]:
        """Yield each sample's index, path, log probability, and that value's margin over the best unsampled score."""
        threshold = -self.agenda[0].negated_score if self.agenda else -np.inf
        for index, (path, log_prob) in enumerate(self.found):
            yield index, path, log_prob, log_prob - threshold

    def _negated_scores(
        self, path: np.ndarray, log_probs: np.ndarray, end: int
    ) -> np.ndarray:
        """Return the negated perturbed log probability of diverging at each step from the branch's fork to ``end``."""
        fork_index = len(self.branch.head)
        log_probs = log_probs[:end]
        divergence_log_probs = self.lattice.log_prob_of_others[path[fork_index:end]]
        if self.branch.excluded:
            divergence_log_probs[0] = np.logaddexp.reduce(
                self.lattice.log_prob[self._options(self.branch)]
            )
        prefix_log_probs = (np.cumsum(log_probs) - log_probs)[fork_index:]
        return (
            np.log(self.random.standard_exponential(len(divergence_log_probs)))
            - prefix_log_probs
            - divergence_log_probs
        )

    def _options(self, branch: _SearchBranch) -> list[int]:
        edges = range(
            self.lattice.first[branch.state], self.lattice.first[branch.state + 1]
        )
        return [edge for edge in edges if edge not in branch.excluded]
