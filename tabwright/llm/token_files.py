"""Binary token files: length-delimited records with masked checksums and a separate offset index.

A data file is a sequence of records, one per document::

    length   unsigned 64-bit, bytes of the body
    check    unsigned 32-bit, masked CRC-32 of the length field
    body     the document id (signed 64-bit), then its token ids
    check    unsigned 32-bit, masked CRC-32 of the body

All numbers are little-endian; token ids take two bytes each where the
vocabulary fits them, else four.  The index beside it (``.index``) holds the
byte offset of every record as unsigned 64-bit integers, so a shuffled reader
can seek to any document.  Masking keeps a checksum over data that itself holds
checksums from matching by construction.

Files are written by the tasks themselves into a shared folder.  Every attempt
of a task writes files of its own, and only those of the attempt that Spark
accepted are listed in the manifest, so lost executors and repeated tasks leave
nothing wrong behind.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.bpe import WordEncoder, read_definition, tokenizer_file
from tabwright.llm.common import limit_batches, read, scratch_folder

END_ID = 0
MANIFEST = "shard int, path string, n_records bigint, n_tokens bigint, n_bytes bigint"
HEADER = struct.Struct("<QI")
#: Bytes read from a data file at a time.
READ_BYTES = 4 << 20


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated right by 15 bits and shifted by a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    """One record around ``body``."""
    length = struct.pack("<Q", len(body))
    return b"".join([length, struct.pack("<I", masked_crc(length)), body, struct.pack("<I", masked_crc(body))])


def unframe(stream) -> Iterator[bytes]:
    """The bodies of all records of a binary stream; raises ValueError where a checksum or length is wrong."""
    while header := stream.read(HEADER.size):
        if len(header) < HEADER.size:
            raise ValueError("the file ends within a record's length")
        length, check = HEADER.unpack(header)
        if masked_crc(header[:8]) != check:
            raise ValueError("a record's length does not match its checksum")
        body, check = stream.read(length), stream.read(4)
        if len(body) < length or len(check) < 4 or masked_crc(body) != struct.unpack("<I", check)[0]:
            raise ValueError("a record's body does not match its checksum")
        yield body


def read_record(data, offset: int) -> bytes:
    """The body of the record at ``offset``, a value of the index, in a seekable file."""
    data.seek(offset)
    return next(unframe(data))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}

    def encode_words(words: list[str]) -> dict[str, bytes]:
        encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(words, encoded)}

    return WordEncoder(encode_words, added)


def write_token_files(docs: DataFrame, definition: str, folder: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every text and write the ids to files below ``folder``, in ascending id order.

    The ids of all records, read file by file in the manifest's order, form one
    sequence; ``end_id`` closes each document, so null and empty texts hold that
    id alone.  Rows with a null id come first; rows that share an id follow each
    other in an arbitrary order.  Returns the manifest, one row per file.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(definition)
    width = "<u2" if _vocabulary_size(definition) <= 1 << 16 else "<u4"
    source = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        store, root = fs.FileSystem.from_uri(folder)
        shard = TaskContext.get().partitionId()
        name = f"{root}/tokens-{shard:06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], width).tobytes()
        records = tokens = offset = 0
        with store.open_output_stream(f"{name}.bin") as data, store.open_output_stream(f"{name}.index") as index:
            for batch in batches:
                for doc_id, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                    body = np.frombuffer(ids, "<u4").astype(width).tobytes() + end
                    # A null id is written as the smallest 64-bit integer, which sorts first too.
                    record = frame(struct.pack("<q", -(1 << 63) if doc_id is None else doc_id) + body)
                    index.write(struct.pack("<Q", offset))
                    data.write(record)
                    offset += len(record)
                    records += 1
                    tokens += len(ids) // 4 + 1
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([shard], pa.int32()), "path": [f"{name}.bin"], "n_records": [records], "n_tokens": [tokens], "n_bytes": [offset]}
        )

    _create(folder)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").withColumn("id_width", F.lit(int(width[-1])))


def _create(folder: str) -> None:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)


def _vocabulary_size(definition: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).get_vocab_size()


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the files of a manifest back: one row per document.

    Returns the document id, ``start`` (ids of all documents before it) and
    ``token_ids`` (little-endian unsigned 32-bit integers).  Checksums are
    verified.
    """
    # One row per file, so this window stays small however many documents there are.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.where("n_records > 0").withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    spread = files.select("path", "start", "id_width").repartition(max(1, manifest.count()), "path")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start, ids, starts, bodies, size = row["start"], [], [], [], 0
                with store.open_input_stream(row["path"], buffer_size=READ_BYTES) as data:
                    for body in unframe(data):
                        tokens = np.frombuffer(body, f"<u{row['id_width']}", offset=8).astype("<u4")
                        doc_id = struct.unpack_from("<q", body)[0]
                        ids.append(None if doc_id == -(1 << 63) else doc_id)
                        starts.append(start)
                        bodies.append(tokens.tobytes())
                        start += len(tokens)
                        size += len(body)
                        if size > READ_BYTES:
                            yield _rows(ids, starts, bodies)
                            ids, starts, bodies, size = [], [], [], 0
                if ids:
                    yield _rows(ids, starts, bodies)

    return spread.mapInArrow(load, "doc_id bigint, start bigint, token_ids binary")


def _rows(ids: list, starts: list, bodies: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(bodies, pa.binary())], names=["doc_id", "start", "token_ids"])


def token_file_index(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and list, from the files, where each document lies and its checksum."""
    folder = scratch_folder(spark, "token-files")
    manifest = write_token_files(read(spark, base, "documents"), read_definition(spark, tokenizer_file(tokenizer_dir)), folder)
    return read_token_files(manifest, folder).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
