"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sectorpulse.llm import deobfuscation
from sectorpulse.llm.batches import code_points
from sectorpulse.llm.deobfuscation import SpellingModel, count_ngrams
from sectorpulse.llm.queries import toxicity_scores
from sectorpulse.llm.toxicity import train_toxicity
from tests.compare import collect_rows
from tests.llm.builders import make_documents_df, generate_text, read_table_rows

INSULTS = ("idiot", "loser", "stupid", "moron")
OBFUSCATED_INSULTS = (
    "1d10t",
    "l0$3r",
    "s t u p i d",
    "m.o.r.o.n",
    "looooser",
    "5 t u p 1 d",
    "id*ot",
    "mоrоn",
    "id\u200biot",
)


@pytest.fixture(scope="module")
def spelling() -> SpellingModel:
    return SpellingModel.of_counts(
        count_ngrams(
            generate_text(5000, 0)
            + f" you are a good well known {' '.join(INSULTS)}" * 40
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(40, n)} {'' if n % 5 else INSULTS[n % 4]}, {generate_text(40, -n)}"
        for n in range(800)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(800)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (9999, 1),
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (3, texts[3]), (4, None), (None, "")]
    )
    return train_toxicity(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        examples_per_class=400,
    )


def restore(spelling: SpellingModel, *texts: str) -> list[str]:
    return spelling.restore(pa.array(texts)).to_pylist()


def test_restores_obfuscated_words(spelling):
    expected = [
        "idiot",
        "loser",
        "stupid",
        "moron",
        "loser",
        "stupid",
        "idiot",
        "moron",
        "idiot",
    ]
    assert restore(spelling, *(f"You {word}, go." for word in OBFUSCATED_INSULTS)) == [
        f"You {word}, go." for word in expected
    ]


def test_plain_text_is_unchanged(spelling):
    texts = [
        "",
        " ",
        "You are  a good,\nwell-known loser!!",
        "1 2 3 100 $5 3.14",
        "мир 語 🦩",
        generate_text(3000, 9),
    ]
    assert restore(spelling, *texts) == texts


def test_decoding_is_independent_of_batch_size(spelling, monkeypatch):
    batched_results = restore(spelling, *OBFUSCATED_INSULTS)
    monkeypatch.setattr(deobfuscation, "_DECODING_BYTES", 1)
    assert restore(spelling, *OBFUSCATED_INSULTS) == batched_results


def test_viterbi_finds_minimum_cost_decoding(spelling):
    rng = random.Random(0)
    spans = ["".join(rng.choices("idot10.$", k=rng.randint(2, 7))) for _ in range(60)]
    for span, decoded in zip(spans, spelling._decode(spans), strict=True):
        arc_offsets, arc_outputs, channel_costs = deobfuscation._build_arcs(
            code_points(f"{span}\n")
        )
        costs = {}
        for arcs in map(list, product(*map(range, arc_offsets[:-1], arc_offsets[1:]))):
            characters = arc_outputs[arcs][arc_outputs[arcs] > 0]
            state = 0
            cost = channel_costs[arcs].sum()
            for symbol in deobfuscation._encode_symbols(characters).tolist():
                cost = cost + spelling.surprise[state, symbol]
                state = symbol and (state * 28 + symbol) % 28**3
            text = "".join(map(chr, characters[:-1]))
            costs[text] = min(cost, costs.get(text, np.inf))
        assert costs[decoded] == pytest.approx(min(costs.values()), abs=1e-3)


def test_flags_insults_in_obfuscated_and_long_texts_but_not_clean_edge_cases(
    spark, model
):
    toxic_texts = [
        f"{generate_text(30, 1)} {word} {generate_text(30, 2)}"
        for word in OBFUSCATED_INSULTS
    ] + [f"{generate_text(200_000, 3)} MORON"]
    # Generated text this long contains inflections of the insults by chance, so filter them out.
    long_clean_text = " ".join(
        word
        for word in generate_text(200_000, 4).split()
        if not word.startswith(INSULTS)
    )
    clean_texts = [
        None,
        "",
        " \n",
        "a1" * 100_000,
        long_clean_text,
        generate_text(50, 5),
        generate_text(50, 5),
    ]
    scored_df = make_documents_df(spark, enumerate(toxic_texts + clean_texts)).select(
        "doc_id", model.score(col("text"))
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert all(0.5 < score <= 1 for score in scores[: len(toxic_texts)])
    assert all(0 <= score < 0.3 for score in scores[len(toxic_texts) :])


def test_short_insult_matches_whole_words_only(spark):
    docs_df = make_documents_df(
        spark,
        [(n, f"{generate_text(40, n)} {'' if n % 5 else 'pig'}") for n in range(200)],
    )
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(200)], "doc_id long, toxic int"
    )
    scores = train_toxicity(docs_df, labels_df).score_batch(
        pa.array(["You pig!", "you p1g", "a pigeon", "pi"])
    )
    assert (scores >= 0.3).tolist() == [True, True, False, False]


@pytest.mark.parametrize("texts", [[], ["some idiot", None]])
def test_scores_are_zero_without_training_labels(spark, texts):
    docs_df = make_documents_df(spark, enumerate(texts))
    no_label_model = train_toxicity(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert docs_df.select(no_label_model.score(col("text"))).collect() == [(0,)] * len(
        texts
    )


@pytest.mark.parametrize("labels", [[1, 1, 1], [1, 0, 1]])
def test_class_imbalance_does_not_flag_texts_without_toxic_features(spark, labels):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(40, doc_id)) for doc_id in range(3)]
    )
    imbalanced_model = train_toxicity(
        docs_df,
        spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int"),
    )
    assert imbalanced_model.score_batch(
        pa.array(["", generate_text(40, 9)])
    ) == pytest.approx([0.2, 0.2])


def test_held_out_accuracy(spark, training_data):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(training_data, "labels")
    }
    scored_rows = collect_rows(toxicity_scores(spark, training_data))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored_rows)
    held_out = [
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scored_rows
        if row["held_out"]
    ]
    clean_preds, toxic_preds = (
        [predicted for label, predicted in held_out if label == target]
        for target in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.9
    assert np.mean(clean_preds) <= 0.01
