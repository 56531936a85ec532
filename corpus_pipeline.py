"""Build packed training sequences from raw documents: filter toxicity, deduplicate, redact secrets, then pack.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. Every stage except the last
preserves its input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sectorpulse.llm.minhash import drop_near_duplicates
from sectorpulse.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_layout,
    read_table,
    train_toxicity_with_holdout,
)
from sectorpulse.llm.secret_scan import ScanLedger
from sectorpulse.scratch import materialize_and_clean_up, resolve_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the dataset's labels. Each row is scored on its text only."""
    model = train_toxicity_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(col("text")) < TOXICITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's lowest ID and all docs with no words."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No documents are dropped."""
    return ScanLedger(spark, resolve_work_folder(spark, None)).redact(
        docs, length="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. Null text is treated as empty."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on a dataset's documents, writing each result as Parquet for the next stage to read.

    A stage's intermediate tables are deleted as soon as its output is materialized.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir), name)
    return docs
