"""Token files: equal-length sequences in Arrow's file format.

Documents are encoded in ascending ``doc_id`` order, each followed by an end
token, and packed without gaps into sequences of ``SEQUENCE`` ids. A file holds
record batches with two fixed-size-list columns, ``ids`` and ``mask`` (false on
the padding after a file's last document). Batches are uncompressed, so a reader
that maps the file gets any sequence by its number without copying.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sproutline.llm.encoding import read_tokenizer
from sproutline.llm.scratch import materialise
from sproutline.llm.tokenizing import byte_codec

SEQUENCE = 2048  # ids in a sequence
BATCH = 256  # sequences in a record batch


def token_schema(dtype: np.dtype, sequence: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), sequence)), ("mask", pa.list_(pa.bool_(), sequence))])


def packed_batch(ids: np.ndarray, schema: pa.Schema, sequence: int) -> pa.RecordBatch:
    """A record batch of ``ids``, padded with zeros to whole sequences."""
    padding = -len(ids) % sequence
    mask = np.ones(len(ids) + padding, bool)
    mask[len(ids):] = False
    ids = np.pad(ids, (0, padding))
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(x), sequence) for x in (ids, mask)], schema=schema)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str,
                      sequence: int = SEQUENCE, batch: int = BATCH) -> DataFrame:
    """Write the token files of ``docs`` below ``folder`` and return their index:
    ``doc_id, file, shard, position`` (ids before it in the file) ``, n_tokens``.

    Each task writes one file under a name of its own. Only files of tasks that
    finished are in the index, so repeated tasks do no harm. A null text is an
    empty one; null ids come first; rows that repeat an id stand in any order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(shared.value)
        end = int(end_id).to_bytes(codec.dtype.itemsize, "little")
        whole, size = sequence * batch * codec.dtype.itemsize, codec.dtype.itemsize
        schema = token_schema(codec.dtype, sequence)
        shard, written = TaskContext.get().partitionId(), 0
        store, path = fs.FileSystem.from_uri(f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex}.arrow")
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(path) as out, pa.ipc.new_file(out, schema) as file:
            rest = bytearray()
            for rows in batches:
                positions, counts = [], []
                for text in rows.column("text"):
                    ids = codec.encode(text.as_py() or "") + end
                    positions.append(written)
                    counts.append(len(ids) // size)
                    written += counts[-1]
                    rest += ids
                    while len(rest) >= whole:
                        file.write_batch(packed_batch(np.frombuffer(bytes(rest[:whole]), codec.dtype), schema, sequence))
                        del rest[:whole]
                n = rows.num_rows
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([path.rpartition("/")[2]] * n, pa.string()), pa.array([shard] * n, pa.int32()),
                     pa.array(positions, pa.int64()), pa.array(counts, pa.int64())],
                    ["doc_id", "file", "shard", "position", "n_tokens"])
            if rest:
                file.write_batch(packed_batch(np.frombuffer(bytes(rest), codec.dtype), schema, sequence))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = ordered.mapInArrow(write, "doc_id bigint, file string, shard int, position bigint, n_tokens bigint")
    return materialise(index, "token-index")


def read_token_digests(index: DataFrame, folder: str) -> DataFrame:
    """Read the files of ``index`` back: ``doc_id, start`` (ids of all documents
    before it) ``, n_tokens, ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, current, ids = None, None, None, np.empty(0)
        for rows in batches:
            sums = []
            for wanted, position, count in zip(*(rows.column(c).to_pylist() for c in ("file", "position", "n_tokens"))):
                if wanted != name:
                    store, path = fs.FileSystem.from_uri(f"{folder}/{wanted}")
                    name, file, current = wanted, pa.ipc.open_file(store.open_input_file(path)), None
                    whole = file.get_batch(0).num_rows * file.schema.field("ids").type.list_size
                crc = 0
                while count:
                    if current != position // whole:
                        current = position // whole
                        ids = file.get_batch(current).column("ids").values.to_numpy(zero_copy_only=True)
                    part = ids[position % whole:position % whole + count]
                    crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                    position, count = position + len(part), count - len(part)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("doc_id", "shard", "position", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "shard", "position", "n_tokens", "ids_crc32"])

    # One row per file: where the file's first id stands among all ids.
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    found = (index.repartition("file").sortWithinPartitions("file", "position")
             .mapInArrow(read, "doc_id bigint, shard int, position bigint, n_tokens bigint, ids_crc32 bigint"))
    return found.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids_crc32")
