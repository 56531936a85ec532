"""Store token ids in Arrow stream files, so a training loop can read any sequence without copying or decoding.

Documents are concatenated in id order and split into fixed-length sequences. Each file has these columns:

- ``input_ids`` and ``attention_mask``: fixed-size lists of that length. Only the last sequence of a file is padded.
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and the exclusive end offset of each.

The stream format has no index, so a Parquet ``manifest`` table next to the files records their batch offsets. Each
task attempt writes to a unique file name and only files in the manifest are read, so failed attempts are harmless.
"""

import uuid
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from sectorpulse import filesystem
from sectorpulse.llm.batches import (
    to_binary_array,
    to_list_array,
    select_document_texts,
    expand_ranges,
    get_list_offsets,
    map_batches,
)
from sectorpulse.llm.tiles import repartition_for_compute
from sectorpulse.llm.tokenization import Encoder, TokenizerSpec
from sectorpulse.sinks.task_folder import TaskFolder

_FILE_METADATA_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("file_name", pa.string()),
        ("sequences", pa.int64()),
        ("tokens", pa.int64()),
        ("batch_sequences", pa.int32()),
        ("batch_offsets", pa.list_(pa.int64())),
    ]
)
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def write_token_files(
    docs_df: DataFrame,
    tokenizer: TokenizerSpec,
    folder: str,
    sequence_length: int = 2048,
    batch_sequences: int = 512,
) -> None:
    """Tokenize each full ``text``, append the EOS token, and write one file per ``doc_id`` range plus the manifest.

    Null or empty text produces only the EOS token. Null ids sort first, and rows with the same id are ordered by a
    hash of their text. Fails if the folder already has a manifest.
    """
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = (
        select_document_texts(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    task_folder = filesystem.resolve_task_folder(docs_df.sparkSession, folder)
    write_partition = partial(
        _write_file, tokenizer, task_folder, sequence_length, batch_sequences
    )
    map_batches(sorted_df, write_partition, _FILE_METADATA_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its global ``first_token`` and ``first_sequence`` offsets."""
    files_df = spark.read.schema(from_arrow_schema(_FILE_METADATA_SCHEMA)).parquet(
        f"{folder}/manifest"
    )
    cumulative_window = Window.orderBy("shard")
    offsets_df = files_df.select(
        "shard",
        (F.sum("tokens").over(cumulative_window) - col("tokens")).alias("first_token"),
        (F.sum("sequences").over(cumulative_window) - col("sequences")).alias(
            "first_sequence"
        ),
    )
    return files_df.join(offsets_df, "shard")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its global token offset (``start``), ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. Padding is excluded.
    """
    files_df = repartition_for_compute(
        read_manifest(spark, folder).select("file_name", "first_token"), "file_name"
    )
    return map_batches(
        files_df,
        partial(_read_files, filesystem.resolve_task_folder(spark, folder)),
        _DOCUMENT_SCHEMA,
    )


class SequenceFile:
    """Random access to a manifest entry's file. Mounted files are memory-mapped; others are read a batch at a time."""

    def __init__(self, folder: TaskFolder, entry: Mapping) -> None:
        fs, root = folder.open()
        self._entry = entry
        self._file = fs.open_input_file(f"{root}/{entry['file_name']}")
        self._schema = pa.ipc.open_stream(self._file).schema

    def __len__(self) -> int:
        return self._entry["sequences"]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file's bytes."""
        batch_index, row_index = divmod(
            range(len(self))[index], self._entry["batch_sequences"]
        )
        self._file.seek(self._entry["batch_offsets"][batch_index])
        batch = pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )


def _write_file(
    tokenizer: TokenizerSpec,
    folder: TaskFolder,
    length: int,
    batch_sequences: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    sequence_batches = _iter_sequence_batches(
        Encoder(tokenizer), length, length * batch_sequences, batches
    )
    if (first_batch := next(sequence_batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:12]}.arrows"
    fs, root = folder.open()
    offsets = [first_batch.schema.serialize().size]
    sequence_count = 0
    token_count = 0
    with fs.open_output_stream(f"{root}/{file_name}") as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            offsets.append(sink.tell())
            sequence_count += len(batch)
            token_count += batch["attention_mask"].values.true_count
    yield [
        [shard],
        [file_name],
        [sequence_count],
        [token_count],
        [batch_sequences],
        [offsets[:-1]],
    ]


def _iter_sequence_batches(
    encoder: Encoder,
    length: int,
    tokens_per_batch: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and pack their token ids into fixed-size batches. Only the last batch may be partial."""
    id_dtype = np.uint16 if encoder.id_limit <= 2**16 else np.uint32
    token_ids = np.zeros(0, id_dtype)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.zeros(0, np.int64)
    for new_doc_ids, new_token_ids, offsets in encoder.encode(batches):
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        doc_ends = np.append(doc_ends, len(token_ids) + offsets[1:])
        token_ids = np.append(token_ids, new_token_ids.astype(id_dtype))
        while len(token_ids) >= tokens_per_batch:
            doc_count = np.searchsorted(doc_ends, tokens_per_batch, side="right")
            yield _build_sequence_batch(
                token_ids[:tokens_per_batch],
                doc_ids[:doc_count],
                doc_ends[:doc_count],
                length,
            )
            token_ids = token_ids[tokens_per_batch:]
            doc_ids = doc_ids[doc_count:]
            doc_ends = doc_ends[doc_count:] - tokens_per_batch
    if len(token_ids):
        yield _build_sequence_batch(token_ids, doc_ids, doc_ends, length)


def _build_sequence_batch(
    token_ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(token_ids) % length)
    offsets = np.searchsorted(
        doc_ends, np.arange(0, len(token_ids) + length, length), side="right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(token_ids, padding), length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(token_ids), bool), padding), length
            ),
            "doc_ids": to_list_array(doc_ids, offsets),
            "doc_ends": to_list_array(
                ((doc_ends - 1) % length + 1).astype(np.int32), offsets
            ),
        }
    )


def _read_files(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    fs, root = folder.open()
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["first_token"]
        carryover_ids = np.zeros(0, "<u4")
        with fs.open_input_stream(f"{root}/{entry['file_name']}") as source:
            for batch in pa.ipc.open_stream(source):
                row_indices, _ = expand_ranges(
                    0, np.diff(get_list_offsets(batch["doc_ends"]))
                )
                doc_ends = (
                    row_indices * batch["input_ids"].type.list_size
                    + batch["doc_ends"].flatten().to_numpy()
                )
                offsets = np.append(0, len(carryover_ids) + doc_ends)
                token_ids = np.append(
                    carryover_ids, batch["input_ids"].flatten().to_numpy()
                )
                yield [
                    batch["doc_ids"].flatten(),
                    start + offsets[:-1],
                    np.diff(offsets),
                    to_binary_array(token_ids, offsets),
                ]
                start, carryover_ids = start + offsets[-1], token_ids[offsets[-1] :]
