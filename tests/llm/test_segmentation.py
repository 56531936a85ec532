"""Tests for segmentation sampling, using exhaustive enumeration and SentencePiece as references."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sectorpulse.llm import segmentation
from sectorpulse.llm.piece_lattice import Vocabulary
from sectorpulse.llm.queries import PIECE_MODEL, sampled_segmentations
from sectorpulse.llm.segmentation import (
    decode,
    encode,
    sample_batch,
    sample_segmentations,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.builders import (
    make_documents_df,
    generate_text,
    read_table_rows,
    tokenizer_file,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "  two  spaces ",
    "tab\tand\nline\x00",
    "naïve 語 🦩 𝔘",
    "<s> </s> <unk>",
    "a" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(tokenizer_file(PIECE_MODEL))


def enumerate_segmentations(
    vocabulary: Vocabulary, text: str, alpha: float
) -> dict[tuple, float]:
    def list_paths(suffix: str) -> list[tuple]:
        splits = (
            (vocabulary.processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        )
        return (
            [
                (piece_id, *path)
                for piece_id, tail in splits
                if piece_id
                for path in list_paths(tail)
            ]
            if suffix
            else [()]
        )

    paths = list_paths(vocabulary.processor.normalize(text))
    weights = np.exp([alpha * vocabulary.log_probs[list(path)].sum() for path in paths])
    return dict(zip(paths, weights / weights.sum(), strict=True))


def draw_samples(
    vocabulary: Vocabulary, text: str, num_trials: int, num_samples: int, alpha: float
) -> list[tuple]:
    batch = pa.record_batch(
        {
            "doc_id": range(num_trials),
            "text": [text] * num_trials,
            "key": range(num_trials),
        }
    )
    _, sample_indices, ids, log_prob, log_inclusion, _ = sample_batch(
        vocabulary, num_samples, alpha, batch
    )
    return list(
        zip(
            sample_indices,
            map(tuple, ids.to_pylist()),
            log_prob,
            log_inclusion,
            strict=True,
        )
    )


@pytest.mark.parametrize("horizon", [1, 192])
def test_returns_each_segmentation_once_when_sample_size_exceeds_total(
    vocabulary, monkeypatch, horizon
):
    monkeypatch.setattr(segmentation, "_HORIZON", horizon)
    expected = enumerate_segmentations(vocabulary, "the cat", 0.3)
    samples = draw_samples(vocabulary, "the cat", 1, 1000, 0.3)
    assert len(samples) == len(expected) > 30
    assert {
        ids: math.exp(log_prob) for _, ids, log_prob, _ in samples
    } == pytest.approx(expected)
    assert {log_inclusion for *_, log_inclusion in samples} == {0}


def test_samples_without_replacement_with_unbiased_weights(vocabulary):
    num_trials = 8000
    probs = enumerate_segmentations(vocabulary, "to be", 0.1)
    samples = draw_samples(vocabulary, "to be", num_trials, 3, 0.1)
    counts = Counter((sample_idx, ids) for sample_idx, ids, *_ in samples)
    weight_sums = Counter()
    for _, ids, log_prob, log_inclusion in samples:
        weight_sums[ids] += math.exp(log_prob - log_inclusion)
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert counts[0, ids] / num_trials == pytest.approx(prob, abs=0.02)
        assert counts[1, ids] / num_trials == pytest.approx(second_prob, abs=0.02)
        assert weight_sums[ids] / num_trials == pytest.approx(prob, abs=0.02)


def test_every_sample_document_gets_three_distinct_lossless_segmentations(
    spark, sample_data, vocabulary
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_data, "documents")
    }
    samples = defaultdict(set)
    for row in collect_rows(sampled_segmentations(spark, sample_data)):
        assert row["lossless"]
        assert vocabulary.processor.decode(row["ids"]) == texts[row["doc_id"]]
        assert -math.inf < row["log_inclusion"] <= 0
        samples[row["doc_id"]].add(tuple(row["ids"]))
    assert samples.keys() == texts.keys()
    assert all(
        len(samples[doc_id]) == 3 for doc_id, text in texts.items() if len(text) > 5
    )


def test_sampling_handles_edge_cases_deterministically(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "no id"),
        (21, generate_text(60_000, 1)),
        *[(22, generate_text(30, 2))] * 2,
    ]
    docs_df = make_documents_df(spark, [*rows, (23, generate_text(30, 2))])
    results = collect_rows(sample_segmentations(docs_df.coalesce(1), vocabulary))
    assert all(row["lossless"] for row in results)
    assert [
        (row["ids"], row["log_prob"], row["log_inclusion"])
        for row in results
        if row["doc_id"] == 20
    ] == [([], 0, 0)]
    duplicate_doc_samples, other_doc_samples = (
        {tuple(row["ids"]) for row in results if row["doc_id"] == doc_id}
        for doc_id in (22, 23)
    )
    assert (
        len(duplicate_doc_samples) == 3
        and not duplicate_doc_samples & other_doc_samples
    )
    assert_rows(sample_segmentations(docs_df.repartition(5), vocabulary), results)
    assert (
        sample_segmentations(make_documents_df(spark, []), vocabulary).collect() == []
    )


def test_batch_with_only_empty_texts(vocabulary):
    assert draw_samples(vocabulary, "", 2, 3, 0.5) == [(0, (), 0, 0)] * 2


def test_encode_and_decode_match_sentencepiece(spark, vocabulary):
    encoded_df = make_documents_df(spark, enumerate([*EDGE_CASE_TEXTS, None])).select(
        "text", encode(col("text"), vocabulary)
    )
    round_trip_df = encoded_df.toDF("text", "ids").withColumn(
        "decoded", decode(col("ids"), vocabulary)
    )
    for text, ids, decoded in round_trip_df.collect():
        assert ids == vocabulary.processor.encode(text or "")
        assert decoded == (text or "")
    edge_case_df = spark.createDataFrame(
        [(None,), ([1, 2],), ([None],), ([-5],), ([10**6],), ([258],)], "ids array<int>"
    )
    unk_text = vocabulary.processor.decode([0])
    assert [
        text
        for (text,) in edge_case_df.select(
            decode(edge_case_df.ids, vocabulary)
        ).collect()
    ] == ["", "", *[unk_text] * 3, "\ufffd"]
