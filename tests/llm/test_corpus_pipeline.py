"""End-to-end tests of the pipeline on a small corpus. The toxic text and the credential are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from sectorpulse.llm.secret_scan import PLACEHOLDER
from sectorpulse.scratch import materialize
from tests.llm.builders import make_documents_df, replace_words, generate_text

CLEAN_DOCS = {doc_id: generate_text(120, doc_id) for doc_id in range(200)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(60, doc_id)} stupid idiot" for doc_id in range(200, 240)
}
INJECTED_DOCS = {
    300: f"{generate_text(60, 300)} 5tup1d i d i o t",
    301: CLEAN_DOCS[1],
    302: replace_words(CLEAN_DOCS[2], 1, 0),
    303: f"{generate_text(40, 303)} password=not-a-real-one",
    304: None,
    305: "",
    306: generate_text(30_000, 306),
    None: generate_text(20, 307),
}


def write_corpus(spark, data_dir, rows, labels) -> str:
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    return write_corpus(
        spark,
        tmp_path,
        [*(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), (3, CLEAN_DOCS[3])],
        labels,
    )


def test_each_stage_changes_only_targeted_documents(spark, corpus):
    results = [spark.read.parquet(f"{corpus}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus), name))
    assert all(docs.dtypes == results[0].dtypes for docs in results[:-1])
    _, non_toxic, deduplicated, redacted, packed = (
        docs.sort("doc_id").collect() for docs in results
    )

    assert {row.doc_id for row in non_toxic} == {*CLEAN_DOCS, *INJECTED_DOCS} - {300}
    assert [row.doc_id for row in deduplicated] == [
        None,
        *CLEAN_DOCS,
        303,
        304,
        305,
        306,
    ]
    (changed,) = (
        after
        for before, after in zip(deduplicated, redacted, strict=True)
        if before != after
    )
    assert (changed.text, changed.n_chars) == (
        f"{generate_text(40, 303)} password={PLACEHOLDER}",
        len(changed.text),
    )
    assert [row.doc_id for row in packed if row.piece == 0] == [
        row.doc_id for row in deduplicated
    ]


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
