"""Apply the corpus operators to a dataset with ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    unhex,
)

from sectorpulse.llm import packing, segmentation, sharding, token_files
from sectorpulse.llm.embedding_dedup import find_near_duplicate_vectors
from sectorpulse.llm.html_extraction import extract_main_text
from sectorpulse.llm.minhash import near_duplicates
from sectorpulse.llm.neighbours import find_nearest_neighbours
from sectorpulse.llm.piece_lattice import Vocabulary
from sectorpulse.llm.secret_scan import BASE_RULES, ScanLedger
from sectorpulse.llm.tokenization import TokenizerSpec
from sectorpulse.llm.toxicity import ToxicityModel, train_toxicity
from sectorpulse.scratch import materialize, resolve_work_folder
from sectorpulse.session import apply_tuning_defaults

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048
TOXICITY_THRESHOLD = 0.3

# Keep Arrow batches small: each task holds several copies of a text batch outside the executor heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 vectors with the largest inner product for every vector whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, count=20
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document and check that each decodes to the original."""
    vocabulary = Vocabulary(_tokenizer_path(tokenizer_dir, PIECE_MODEL))
    return segmentation.sample_segmentations(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors connected by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text(col("html")).alias("text")
    )
    return articles_df.withColumn("n_chars", length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    score = train_toxicity_with_holdout(
        docs_df, read_table(spark, data_dir, "labels")
    ).score(col("text"))
    scored_df = docs_df.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 2048-token sequences as possible and return each piece's position."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts. Null text is treated as empty."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    doc_stats_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("digest"),
    )
    docs_df = materialize(doc_stats_df, "digests")
    sharded_df = sharding.assign_shards(
        docs_df.drop("digest"),
        sharding.link_equal_values(docs_df, "digest"),
        num_shards,
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write all token ids to Arrow stream files, then read back each document's location and checksum."""
    tokenizer = TokenizerSpec.read(
        _tokenizer_path(tokenizer_dir, WORD_TOKENIZER), end_id=2
    )
    folder = resolve_work_folder(spark, folder)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer, folder
    )
    return _with_checksum(token_files.read_documents(spark, folder))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 85% of their three-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.85
    )


def secret_findings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Reruns with the same ``folder`` are incremental and scan only new content."""
    scanned_df = ScanLedger(spark, resolve_work_folder(spark, folder)).scan(
        read_table(spark, data_dir, "documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the session tuning defaults and read one of the dataset's Parquet tables, inferring its schema."""
    apply_tuning_defaults(spark, SMALL_BATCH_CONF)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_toxicity_with_holdout(
    docs_df: DataFrame, labels_df: DataFrame
) -> ToxicityModel:
    """Train on three quarters of the labels, holding out the rest for evaluation."""
    return train_toxicity(docs_df, labels_df.filter(~_is_held_out()))


def build_packing_layout(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, replacing its token ids with a checksum."""
    tokenizer = TokenizerSpec.read(
        _tokenizer_path(tokenizer_dir, WORD_TOKENIZER), end_id=0
    )
    return packing.pack_pieces(
        _with_checksum(packing.tokenize_and_split(docs_df, tokenizer, SEQUENCE_LENGTH)),
        SEQUENCE_LENGTH,
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
