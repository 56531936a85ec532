"""Tests for encoding, sequence packing and token files, using the tokenizers library as the reference."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from tokenizers import Tokenizer

from sectorpulse import filesystem
from sectorpulse.llm import tokenization
from sectorpulse.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from sectorpulse.llm.queries import WORD_TOKENIZER, packed_pieces, token_file_contents
from sectorpulse.llm.token_files import (
    SequenceFile,
    read_documents,
    read_manifest,
    write_token_files,
)
from sectorpulse.llm.tokenization import Encoder, TokenizerSpec
from tests.compare import collect_rows
from tests.llm.builders import (
    make_documents_df,
    generate_text,
    read_table_rows,
    tokenizer_file,
    unpack_token_ids,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0\u2003.,'%_aAsZ1ßİΣé\u0301語🦩\x00",
    "'ll",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (4, generate_text(20_000, 0)),
    (5, "a " * 63),
]


@pytest.fixture(scope="module")
def spec() -> TokenizerSpec:
    return TokenizerSpec.read(tokenizer_file(WORD_TOKENIZER), end_id=2)


@pytest.fixture(scope="module")
def ids_of(spec):
    tokenizer = Tokenizer.from_str(spec.definition)
    return lambda text, end_id=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sequence_lengths(pieces: list[dict]) -> Counter:
    """Return the token count of each sequence, after asserting that its pieces have no gaps or overlaps."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return lengths


@pytest.mark.parametrize(
    ("name", "by_words"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_words):
    encoder = Encoder(TokenizerSpec.read(tokenizer_file(name), 7))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert encoder.by_words == by_words
    text_strategy = (
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
        | strategies.text()
    )

    @hypothesis.settings(max_examples=300, deadline=None, database=None)
    @hypothesis.example(["İ.", "\u0958!", "é, É."])
    @given(strategies.lists(text_strategy, min_size=1))
    def assert_matches_reference(texts: list[str]) -> None:
        ((_, ids, offsets),) = encoder.encode(
            [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
        )
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


@pytest.mark.parametrize("shared_bytes", [1, 3000, 10**6])
def test_sharing_words_across_batches_preserves_document_tokens(
    spec, ids_of, monkeypatch, shared_bytes
):
    monkeypatch.setattr(tokenization, "_SHARED_BYTES", shared_bytes)
    texts = [generate_text(n % 40, n) for n in range(100)]
    batches = pa.table({"doc_id": range(100), "text": texts}).to_batches(
        max_chunksize=7
    )
    encoded = [
        (doc_id, doc_tokens.tolist())
        for doc_ids, ids, offsets in Encoder(spec).encode(batches)
        for doc_id, doc_tokens in zip(
            doc_ids.to_pylist(), np.split(ids, offsets[1:-1]), strict=True
        )
    ]
    assert encoded == list(enumerate(map(ids_of, texts)))


def test_subset_sum_matches_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        lengths, capacity = rng.choices(
            range(3, 30, rng.randint(1, 9)), k=9
        ), rng.randint(0, 90)
        best_sum = max(
            total
            for size in range(10)
            for total in map(sum, combinations(lengths, size))
            if total <= capacity
        )
        subset = solve_subset_sum(Counter(lengths), capacity)
        assert sum(subset.elements()) == best_sum and subset <= Counter(lengths)


def test_minimum_bin_slack_beats_best_fit_decreasing_at_any_scale():
    # Best-fit decreasing packs 5 and 4 together and then needs a third bin.
    plan = list(plan_bins({5: 10**12, 4: 10**12, 3: 3 * 10**12, 2: 10**12}, 10))
    assert sum(num_bins for _, num_bins in plan) == 2 * 10**12
    assert sum(num_bins for _, num_bins in plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == 2


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_data, ids_of):
    pieces = collect_rows(packed_pieces(spark, sample_data))
    expected = []
    for row in read_table_rows(sample_data, "documents"):
        ids = ids_of(row["text"], 0)
        chunks = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (row["doc_id"], n, n * 2048, len(chunk), checksum(chunk))
            for n, chunk in enumerate(chunks)
        ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths.values()) <= 2048
    assert len(lengths) <= 1.005 * lengths.total() / 2048 + 1


def test_edge_case_rows_round_trip_through_packed_sequences(spark, spec, ids_of):
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_and_split(make_documents_df(spark, EDGE_CASE_ROWS), spec, 64)
        ),
        64,
    )
    pieces = collect_rows(packed_df)
    sequences = {
        row["sequence_id"]: unpack_token_ids(row["ids"])
        for row in collect_rows(assemble_sequences(packed_df))
    }
    assert sequence_lengths(pieces) == {
        sequence_id: len(sequences[sequence_id])
        for sequence_id in range(len(sequences))
    }
    restored = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        restored[piece["doc_id"]] += sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += ids_of(text)
    assert restored == expected


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark, spec):
    assert (
        pack_pieces(tokenize_and_split(make_documents_df(spark, []), spec)).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            10,
        )


def test_sample_data_round_trips_through_token_files(spark, sample_data, ids_of):
    docs = sorted(
        (row["doc_id"], ids_of(row["text"]))
        for row in read_table_rows(sample_data, "documents")
    )
    starts = accumulate((len(ids) for _, ids in docs[:-1]), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(docs, starts, strict=True)
    ]
    assert sorted(token_file_contents(spark, sample_data).collect()) == expected


def test_token_files_sort_edge_case_rows_and_support_zero_copy_random_access(
    spark, spec, ids_of, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*EDGE_CASE_ROWS, *((10 + n, generate_text(n, n)) for n in range(60))]
    output_dir = str(tmp_path / "with space")
    write_token_files(
        make_documents_df(spark, rows[::-1]),
        spec,
        output_dir,
        sequence_length=16,
        batch_sequences=4,
    )
    # Simulate a truncated file left behind by a failed task.
    Path(output_dir, "tokens-000000-lost.arrows").write_bytes(b"cut off")
    expected = [(doc_id, ids_of(text)) for doc_id, text in rows]
    results = read_documents(spark, output_dir).sort("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in results] == expected

    manifest = read_manifest(spark, output_dir).sort("shard").collect()
    token_stream = []
    assert len(manifest) > 3
    for entry in manifest:
        sequences = SequenceFile(
            filesystem.resolve_task_folder(spark, output_dir), entry
        )
        allocated_before = pa.total_allocated_bytes()
        reversed_sequences = [
            sequences[index] for index in reversed(range(len(sequences)))
        ]
        assert pa.total_allocated_bytes() <= allocated_before
        assert {(len(ids), len(mask)) for ids, mask in reversed_sequences} == {(16, 16)}
        token_stream += [
            token
            for ids, mask in reversed(reversed_sequences)
            for token in ids.filter(mask).to_pylist()
        ]
    assert token_stream == [token for _, ids in expected for token in ids]


def test_empty_input_round_trips_through_token_files(spark, spec, tmp_path):
    write_token_files(make_documents_df(spark, []), spec, str(tmp_path))
    assert read_documents(spark, str(tmp_path)).collect() == []
