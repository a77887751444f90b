"""Token ids as length-delimited binary records.

Documents are written in key order, or in the order given, one file per partition.  A record is

    length of the ids in bytes   unsigned 64 bits
    masked CRC-32 of the length  unsigned 32 bits
    the ids                      unsigned 16 or 32 bits each
    masked CRC-32 of the ids     unsigned 32 bits

all little-endian, 16 bits when the vocabulary has at most 65,536 ids.  Beside
each data file stands an index with the key, offset and number of ids of every
record, so that a training run can read records in any order.  A manifest lists
the files in key order with their totals; files of failed attempts are not in it.

Null texts are empty, so they hold the end id alone.  A null key is written as
the smallest long and comes first.  Rows with equal keys each get a record.  An
empty table gives a manifest without files.
"""

from __future__ import annotations

import functools
import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tokenizer_words import WordTable

NULL_KEY = -(1 << 63)
INDEX = np.dtype([("key", "<i8"), ("offset", "<u8"), ("n_ids", "<u8")])
MANIFEST = "manifest.json"
READ_BYTES = 8 << 20
LENGTH, CHECKSUM = struct.Struct("<Q"), struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and shifted by a constant, so that a checksum of data with checksums stays strong."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = LENGTH.pack(len(payload))
    return b"".join((length, CHECKSUM.pack(masked_crc(length)), payload, CHECKSUM.pack(masked_crc(payload))))


def unframe(record: bytes | memoryview) -> bytes:
    """The payload of one record; ``ValueError`` if a checksum or the length is wrong."""
    length, payload = bytes(record[:8]), bytes(record[12:-4])
    if (CHECKSUM.unpack(record[8:12])[0] != masked_crc(length) or LENGTH.unpack(length)[0] != len(payload)
            or CHECKSUM.unpack(record[-4:])[0] != masked_crc(payload)):
        raise ValueError("a token record is damaged")
    return payload


@functools.cache
def id_encoder(tokenizer_path: str) -> tuple[str, Callable[[str | None], bytes]]:
    """The type of ids and the function from a text to its packed ids, kept by each worker."""
    table = WordTable(tokenizer_path, lambda ids: np.array(ids, kind).tobytes(), b"".join)
    kind = "<u2" if table.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        if "<|" in text and table.special.search(text):
            return table.value(table.tokenizer.encode(text, add_special_tokens=False).ids)
        return table.encode(text)

    return kind, encode


def write_token_records(df: DataFrame, folder: str, tokenizer_path: str, end_id: int, key_col: str = "doc_id",
                        text_col: str = "text", sort: bool = True) -> None:
    """Write the ids of every text, each followed by ``end_id``.

    Records are in ascending key order; without ``sort`` they keep the order of the rows.
    ``folder`` must be new and reachable by every executor; any file system
    known to Arrow will do.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.coalesce(F.col(key_col).cast("long"), F.lit(NULL_KEY)).alias("key"),
                     F.col(text_col).alias("text"))
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, encode = id_encoder(tokenizer_path)
        end, width = np.array([end_id], kind).tobytes(), np.dtype(kind).itemsize
        system, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:8]}"
        index, offset, out = [], 0, None
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                payload = encode(text.as_py()) + end
                out = out or system.open_output_stream(f"{root}/{name}.bin", buffer_size=1 << 20)
                out.write(record := frame(payload))
                index.append((key, offset, len(payload) // width))
                offset += len(record)
        if out:
            out.close()
            table = np.array(index, INDEX)
            with system.open_output_stream(f"{root}/{name}.idx") as beside:
                beside.write(table.tobytes())
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "ids": [int(table["n_ids"].sum())],
                                              "kind": [kind]})

    if sort:
        rows = rows.repartitionByRange(partitions, "key").sortWithinPartitions("key")
    written = (rows.mapInArrow(write, "part long, name string, ids long, kind string").collect())
    files = [{"name": r["name"], "ids": r["ids"], "kind": r["kind"]} for r in sorted(written)]
    with system.open_output_stream(f"{root}/{MANIFEST}") as out:
        out.write(json.dumps(files).encode())


def read_records(system: fs.FileSystem, path: str) -> Iterator[tuple[int, bytes]]:
    """Key and payload of each record of a file, read in large pieces."""
    with system.open_input_stream(f"{path}.idx") as beside:
        index = np.frombuffer(beside.read(), INDEX)
    with system.open_input_file(f"{path}.bin") as data:
        ends = [*index["offset"][1:].tolist(), data.size()]
        piece, begin = b"", 0
        for key, offset, end in zip(index["key"].tolist(), index["offset"].tolist(), ends, strict=True):
            if end > begin + len(piece):
                begin, piece = offset, data.read_at(max(READ_BYTES, end - offset), offset)
            yield key, unframe(memoryview(piece)[offset - begin:end - begin])


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: ``key``, ``start`` (ids of all records before it), ``n_tokens`` and ``ids``.

    ``ids`` holds unsigned little-endian 32-bit integers.  Checksums are verified.
    """
    system, root = fs.FileSystem.from_uri(folder)
    with system.open_input_stream(f"{root}/{MANIFEST}") as source:
        files = json.loads(source.read())
    starts = np.cumsum([0, *[f["ids"] for f in files]]).tolist()
    listed = spark.createDataFrame([(i, f["name"], f["kind"], starts[i]) for i, f in enumerate(files)],
                                   "place int, name string, kind string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start, rows, size = row["start"], [], 0
                for key, payload in read_records(system, f"{root}/{row['name']}"):
                    ids = np.frombuffer(payload, row["kind"])
                    rows.append((None if key == NULL_KEY else key, start, len(ids), ids.astype("<u4").tobytes()))
                    start, size = start + len(ids), size + 4 * len(ids)
                    if size > READ_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
                yield as_batch(rows)

    return (listed.repartitionById(max(1, len(files)), "place")
                  .mapInArrow(read, "key long, start long, n_tokens long, ids binary"))


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"key": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())],
                                      names=list(kinds))
