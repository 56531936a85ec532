"""Test MinHash near-duplicate detection against an exact all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np

from sectorpulse.definitions import sql_definition
from sectorpulse.llm import minhash
from sectorpulse.llm.minhash import drop_near_duplicates, near_duplicates
from sectorpulse.llm.queries import text_duplicates
from sectorpulse.llm.shingles import (
    JaccardSimilarity,
    TensoredBands,
    fold_bitmap,
    build_parity_bitmap,
)
from tests.llm.builders import (
    find_reference_components,
    make_documents_df,
    replace_words,
    generate_text,
)


def compute_exact_components(texts: list[str]) -> dict[int, int]:
    shingles = [
        {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(str.split, texts)
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return find_reference_components(range(len(texts)), edges)


def test_sample_results_match_sql_definition(spark, sample_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
        expected = conn.sql(sql_definition(text_duplicates)).fetchall()
    assert sorted(text_duplicates(spark, sample_data).collect()) == sorted(expected)


def test_skewed_buckets_do_not_miss_duplicates(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_ROWS", 40)
    monkeypatch.setattr(minhash, "_FIRST_PARTNERS", 1)
    base_text = generate_text(200, 0)
    shared_prefix = generate_text(80, 1)
    edit_chain = [generate_text(300, 2)]
    for step in range(25):
        edit_chain.append(replace_words(edit_chain[-1], 5, step))
    texts = [
        *(replace_words(base_text, 7 - seed % 7, seed) for seed in range(200)),
        *(
            f"{shared_prefix} {generate_text(14, 100 + seed // 2)} {seed}"
            for seed in range(100)
        ),
        *edit_chain,
        *[edit_chain[9]] * 150,
    ]
    expected = compute_exact_components(texts)
    assert 60 < len(set(expected.values())) < 200
    result = near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert dict(result.select("doc_id", "component_id").collect()) == expected


def test_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(22, 0).split()
    long_text = generate_text(150_000, 1)
    texts = [
        *(
            None,
            "",
            " \t\n",
            "Two WORDS",
            "two\x0bwords\r\n",
            "two",
            "É",
            "é",
            "two\xa0words",
        ),
        *(
            " ".join(words),
            " ".join(words[:19]),
            " ".join(words[4:]),
            long_text,
            f"{long_text} more",
        ),
    ]
    rows = [*enumerate(texts), (5, "two"), (None, "two")]
    result = (
        near_duplicates(make_documents_df(spark, rows), words=3, threshold=0.85)
        .sort("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in result] == [
        1,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
        20,
        17,
        16,
        149_998,
        149_999,
    ]
    assert [row.component_id for row in result] == [
        None,
        0,
        1,
        2,
        3,
        3,
        5,
        5,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
        12,
    ]
    assert [row.doc_id for row in result if not row.kept] == [4, 10, 13]


def test_keeps_one_row_per_component_and_preserves_schema(spark):
    text = generate_text(100, 0)
    docs = make_documents_df(
        spark,
        [
            (2, replace_words(text, 1, 0)),
            (1, text),
            (1, text),
            (3, None),
            (4, None),
            (None, text),
        ],
    )
    reordered_df = docs.select(*reversed(docs.columns))
    deduplicated_df = drop_near_duplicates(reordered_df)
    assert deduplicated_df.dtypes == reordered_df.dtypes
    assert deduplicated_df.sort("doc_id").select("doc_id", "text").collect() == [
        (None, text),
        (1, text),
        (3, None),
        (4, None),
    ]


def test_empty_table(spark):
    assert near_duplicates(make_documents_df(spark, [])).collect() == []


def test_half_key_collision_rate_matches_theory():
    similarity = JaccardSimilarity(1, Fraction(4, 5))
    bands = TensoredBands.catching(0.8, 1e-5, 4, seed=0)
    collisions = []
    for pair_id in range(300):
        left, right = (
            " ".join(f"{pair_id}-{i}" for i in range(start, start + 90)).encode()
            for start in (0, 10)
        )
        collisions.append(
            bands.halves(similarity.hashes(left))
            == bands.halves(similarity.hashes(right))
        )
    assert abs(np.mean(collisions) - 0.8**4) < 0.02
    assert np.reshape(collisions, (300, 2, -1)).any(axis=2).all()


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    similarity = JaccardSimilarity(3, Fraction(4, 5))
    for seed in range(50):
        texts = [
            (text := generate_text(20 + 9 * seed, seed)).encode(),
            replace_words(text, 1 + seed % 9, seed).encode(),
        ]
        diff_size = len(similarity.shingles(texts[0]) ^ similarity.shingles(texts[1]))
        bitmaps = [build_parity_bitmap(similarity.hashes(text)) for text in texts]
        for bitmap_words in (1, len(bitmaps[0]) // 8):
            assert (
                np.bitwise_count(
                    fold_bitmap(bitmaps[0], bitmap_words)
                    ^ fold_bitmap(bitmaps[1], bitmap_words)
                ).sum()
                <= diff_size
            )
