"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Bin packing uses the minimum bin slack heuristic (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Pieces of equal length
are interchangeable, so the plan is computed from a length histogram, whose size is bounded by the sequence length
regardless of corpus size. Each piece is then assigned a position by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from sectorpulse.llm.batches import (
    to_binary_array,
    select_document_texts,
    expand_ranges,
    map_batches,
)
from sectorpulse.llm.offsets import with_offsets
from sectorpulse.llm.tokenization import Encoder, TokenizerSpec
from sectorpulse.scratch import materialize

_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs_df: DataFrame, tokenizer: TokenizerSpec, capacity: int = 2048
) -> DataFrame:
    """Tokenize each full ``text``, append the EOS token, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, a 0-based ``piece`` index, its ``start`` in the document, its ``length``, and its ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text produces only the EOS token. Every row is tokenized,
    including those with a null or duplicate id.
    """
    return map_batches(
        select_document_texts(docs_df),
        partial(_tokenize_and_split_batches, tokenizer, capacity),
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both 0-based and without gaps.

    The input needs ``doc_id``, ``piece`` and ``length``. Existing ``sequence_id`` and ``offset`` columns are replaced;
    all others are preserved. Duplicate rows are packed separately, and a hash of ``doc_id`` and ``piece`` breaks ties
    between equal lengths. Raises ``ValueError`` if a length is null, less than 1 or greater than ``capacity``.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    staged_df = materialize(
        input_df.select("doc_id", "piece", "length", struct("*").alias("row")), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(staged_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    # The plan's size is bounded by the capacity: each packing pattern exhausts, or nearly exhausts, one length.
    plan = np.array(
        list(_generate_placements(plan_bins(length_counts, capacity))), np.int64
    ).reshape(-1, len(_PLACEMENT_COLUMNS))
    placements_df = broadcast(
        pieces_df.sparkSession.createDataFrame(
            pa.table(list(plan.T), names=_PLACEMENT_COLUMNS)
        )
    )
    ranked_df = with_offsets(
        staged_df, "rank", lit(1), key=["doc_id", "piece"], within=["length"]
    )
    return (
        ranked_df.join(placements_df, "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into each sequence's ``ids``, with ``doc_ids`` and ``lengths`` for the attention mask."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length), each with the number of bins that use it.

    Each pattern starts with the longest remaining piece, so hard-to-fit pieces aren't left until the end. The
    minimum-slack pattern stays optimal while its pieces are available, so all of its bins are allocated at once.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset of lengths with the largest sum up to ``max_sum``, preferring those listed first.

    Uses bitset dynamic programming: bit ``s`` is set if the sum ``s`` is reachable. Copies of each length are added in
    groups of 1, 2, 4 and so on (binary splitting), which can be combined to form any count.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in length_counts.items():
        remaining = min(count, max_sum // length)
        group_size = 1
        while remaining:
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> max_sum:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _generate_placements(
    plan: Iterator[tuple[Counter, int]],
) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in plan:
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * count - 1, sequence_id, count, offset
            next_rank[length] += num_bins * count
            offset += length * count
        sequence_id += num_bins


def _tokenize_and_split_batches(
    tokenizer: TokenizerSpec, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for doc_ids, token_ids, doc_offsets in Encoder(tokenizer).encode(batches):
        doc_idx, piece_idx = expand_ranges(0, -(-np.diff(doc_offsets) // capacity))
        piece_offsets = np.append(
            doc_offsets[doc_idx] + piece_idx * capacity, len(token_ids)
        )
        yield [
            doc_ids.take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            np.diff(piece_offsets),
            to_binary_array(token_ids, piece_offsets),
        ]
