"""Store token ids as Arrow stream files that a training loop can memory-map for random access.

A folder contains one file per range of document ids, plus the Parquet table `_manifest`. Within a file,
documents are concatenated and packed into fixed-length sequences; only the last sequence is padded. Each row is
one sequence:

    input_ids        fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask   fixed-size list of bool, false on padding
    document_starts  fixed-size list of bool, true on each document's first token
    doc_ids          list of the documents that start in this sequence

The manifest is written last and lists only files from successful tasks, so readers never see partial output from
a lost executor. It also stores the byte offset of each batch, because stream files have no footer.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from txnscore.functions.task_files import resolve_filesystem, open_file
from txnscore.llm.corpus import select_utf8_text
from txnscore.llm.kernels.text import lengths_to_offsets
from txnscore.llm.kernels.tokens import Vocabulary, encode_documents, ids_column
from txnscore.operators.running import with_running_totals
from txnscore.sources import files
from txnscore.sources.scratch import workspace

MANIFEST = "_manifest"


@dataclass(frozen=True)
class _BatchLayout:
    """The token dtype and batch dimensions shared by all files in a folder."""

    id_type: type
    sequence_length: int
    batch_sequences: int

    def batches(
        self, documents: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Pack tokenized documents into fixed-size batches. Only the last batch may be partial."""
        tokens_per_batch = self.sequence_length * self.batch_sequences
        ids = np.zeros(0, self.id_type)
        start_mask = np.zeros(0, bool)
        doc_ids = pa.array([], pa.int64())
        for new_doc_ids, new_ids, offsets in documents:
            new_start_mask = np.zeros(len(new_ids), bool)
            new_start_mask[offsets[:-1]] = True
            ids = np.concatenate([ids, new_ids.astype(self.id_type)])
            start_mask = np.concatenate([start_mask, new_start_mask])
            doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
            while len(ids) >= tokens_per_batch:
                n_starts = np.count_nonzero(start_mask[:tokens_per_batch])
                yield self._batch(
                    ids[:tokens_per_batch],
                    start_mask[:tokens_per_batch],
                    doc_ids[:n_starts],
                )
                ids = ids[tokens_per_batch:]
                start_mask = start_mask[tokens_per_batch:]
                doc_ids = doc_ids[n_starts:]
        if len(ids):
            yield self._batch(ids, start_mask, doc_ids)

    def _batch(
        self, ids: np.ndarray, start_mask: np.ndarray, doc_ids: pa.Array
    ) -> pa.RecordBatch:
        length = self.sequence_length
        flat = {
            "input_ids": ids,
            "attention_mask": np.ones(len(ids), bool),
            "document_starts": start_mask,
        }
        padded = {
            name: np.pad(values, (0, -len(ids) % length))
            for name, values in flat.items()
        }
        columns = {
            name: pa.FixedSizeListArray.from_arrays(values, length)
            for name, values in padded.items()
        }
        starts_per_sequence = padded["document_starts"].reshape(-1, length).sum(axis=1)
        return pa.record_batch(
            columns
            | {
                "doc_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(starts_per_sequence), doc_ids
                )
            }
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
) -> None:
    """Tokenize each text, append `end_id` and write the token ids to a new folder in ascending `doc_id` order.

    The folder must be empty or not exist, and its filesystem must be accessible to PyArrow on every executor.

    A null or empty text produces only `end_id`, and a long text spans as many sequences as needed. All rows are
    written, including duplicates. Null ids sort first, and ties are broken by a hash of the text. Other columns
    are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if min(sequence_length, batch_sequences) < 1:
        raise ValueError("sequences and batches can't be empty")
    if files.list_names(spark, folder):
        raise FileExistsError(f"won't write token files to {folder}, which isn't empty")
    vocabulary = Vocabulary.read(tokenizer_path)
    id_type = np.uint16 if max(end_id, vocabulary.largest_id) < 1 << 16 else np.uint32
    layout = _BatchLayout(id_type, sequence_length, batch_sequences)
    folder = files.qualify_path(spark, folder)
    files.make_dirs(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_file(
            layout.batches(encode_documents(batches, vocabulary, end_id)), folder
        )

    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_utf8_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    entry_schema = "shard long, file string, tokens long, sequences long, batch_offsets array<long>"
    with workspace(spark, "token-files") as stage:
        entries = stage(sorted_docs.mapInArrow(write_partition, entry_schema))
        manifest = with_running_totals(
            entries, [], ["shard"], ["tokens", "sequences"], source=entries
        ).select(
            "file",
            (col("tokens_upto") - col("tokens")).alias("first_token"),
            col("tokens").alias("n_tokens"),
            (col("sequences_upto") - col("sequences")).alias("first_sequence"),
            col("sequences").alias("n_sequences"),
            lit(batch_sequences).alias("batch_sequences"),
            "batch_offsets",
        )
        manifest.write.parquet(f"{folder}/{MANIFEST}")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a task's batches to a file unique to this task attempt, and yield its manifest entry."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"part-{shard:06d}-{uuid.uuid4().hex}.arrows"
    entry = {
        "shard": shard,
        "file": file_name,
        "tokens": 0,
        "sequences": 0,
        "batch_offsets": [],
    }
    file_system, path = resolve_filesystem(f"{folder}/{file_name}")
    with file_system.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["batch_offsets"].append(
                sink.tell() - pa.ipc.get_record_batch_size(batch)
            )
            entry["tokens"] += batch["attention_mask"].flatten().true_count
            entry["sequences"] += batch.num_rows
    yield pa.RecordBatch.from_pylist([entry])


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into a DataFrame with one row per document.

    `start` is the document's global token offset, and `n_tokens` is its length, including the end token. `ids`
    holds the token ids as little-endian unsigned 32-bit integers.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}").select("file", "first_token")
    repartitioned = manifest.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned.mapInArrow(
        partial(_read_files, folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_files(
    folder: str, entries: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in entries):
        position = entry["first_token"]
        with open_file(f"{folder}/{entry['file']}") as source:
            for doc_ids, ids, offsets in _reassemble_documents(
                pa.ipc.open_stream(source)
            ):
                columns = [
                    doc_ids,
                    position + offsets[:-1],
                    np.diff(offsets),
                    ids_column(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                position += offsets[-1]


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Unpack the output of `_BatchLayout.batches`, buffering the last document until its end is known."""
    ids = np.zeros(0, "<u4")
    starts = np.zeros(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in batches:
        flat = {name: batch[name].flatten() for name in batch.column_names}
        new_starts = np.flatnonzero(
            flat["document_starts"].to_numpy(zero_copy_only=False)
        )
        starts = np.concatenate([starts, len(ids) + new_starts])
        ids = np.concatenate(
            [ids, flat["input_ids"].to_numpy()[: flat["attention_mask"].true_count]]
        )
        doc_ids = pa.concat_arrays([doc_ids, flat["doc_ids"]])
        yield doc_ids[:-1], ids[: starts[-1]], starts
        ids = ids[starts[-1] :]
        starts = np.zeros(1, np.int64)
        doc_ids = doc_ids[-1:]
    yield doc_ids, ids, np.append(starts, len(ids))


class SequenceReader:
    """Random-access reader for a folder's sequences that needs no Spark. Local files are memory-mapped (zero-copy)."""

    def __init__(self, folder: str):
        file_system, path = resolve_filesystem(f"{folder}/{MANIFEST}")
        self._folder = folder
        self._manifest = pq.read_table(path, filesystem=file_system).sort_by(
            "first_sequence"
        )
        self._bounds = lengths_to_offsets(self._manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, number: int) -> pa.RecordBatch:
        """Return the sequence at index `number` as a single-row batch."""
        if not 0 <= number < len(self):
            raise IndexError(f"there is no sequence {number}")
        (entry,) = self._manifest.slice(
            np.searchsorted(self._bounds, number, "right") - 1, 1
        ).to_pylist()
        batch_index, row_index = divmod(
            number - entry["first_sequence"], entry["batch_sequences"]
        )
        with open_file(f"{self._folder}/{entry['file']}") as source:
            schema = pa.ipc.read_schema(source)
            source.seek(entry["batch_offsets"][batch_index])
            return pa.ipc.read_record_batch(pa.ipc.read_message(source), schema).slice(
                row_index, 1
            )
