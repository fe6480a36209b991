"""Binary token files: the ids of many documents in one array, with compact boundaries.

A file holds documents in ascending id order::

    magic "TOKENS01", then <QQqQ>: documents without an id, bytes per token id,
    smallest document id, number of token ids
    Elias-Fano code of the document ids, less the smallest
    Elias-Fano code of the end of each document in the id array
    the token ids, little-endian

Files are named by their place in the whole, so a reader sees all documents in
order.  Each is written under a name of its own attempt and then renamed; a
task that runs again leaves the same files.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.llm.batches import slices
from orderlens.llm.elias_fano import EliasFano
from orderlens.llm.tables import read
from orderlens.llm.tokens import share_tokenizer, shared_encoder, tokenizer_text
from orderlens.sources.storage import shared_root
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

MAGIC = b"TOKENS01"
END_ID = 2
FILE_TOKENS = 4_000_000
HEAD = "<8sQQqQ"


def to_bytes(doc_ids: list[int | None], token_ids: list[bytes]) -> bytes:
    """One file: ``doc_ids`` ascending, nulls first, and each document's ids as 32-bit integers."""
    ends = np.cumsum([len(ids) // 4 for ids in token_ids], dtype=np.int64)
    joined = np.frombuffer(b"".join(token_ids), "<u4")
    joined = joined.astype("<u2") if not len(joined) or joined.max() < 1 << 16 else joined
    known = np.array([i for i in doc_ids if i is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    head = struct.pack(HEAD, MAGIC, len(doc_ids) - len(known), joined.itemsize, least, len(joined))
    return head + EliasFano.encode(known - least) + EliasFano.encode(ends) + joined.tobytes()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, data: bytes) -> None:
        magic, self.without_id, width, self.least, count = struct.unpack_from(HEAD, data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.known = EliasFano(data, struct.calcsize(HEAD))
        self.ends = EliasFano(data, self.known.end)
        self.ids = np.frombuffer(data, f"<u{width}", count, self.ends.end)

    def __len__(self) -> int:
        return len(self.ends)

    def __getitem__(self, i: int) -> np.ndarray:
        """Token ids of document ``i`` of the file."""
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def doc_ids(self) -> list[int | None]:
        """Ids of all documents of the file."""
        return [None] * self.without_id + (self.known.all() + self.least).tolist()


def write(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode ``doc_id`` / ``text`` into token files in ``folder``, a new folder that all executors reach.

    Each document ends with the id 2; a null text has only that.  Returns one
    row per file: ``file``, ``part``, ``number`` (its place) and ``tokens``.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared)
        part, number = TaskContext.get().partitionId(), 0
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        held: tuple[list, list] = ([], [])

        def store_file() -> pa.RecordBatch:
            name, own = f"{part:07d}-{number:07d}.tokens", f"{path}/_{uuid4().hex}"
            with store.open_output_stream(own) as out:
                out.write(to_bytes(*held))
            if store.get_file_info(f"{path}/{name}").type == fs.FileType.NotFound:
                store.move(own, f"{path}/{name}")
            else:
                store.delete_file(own)
            tokens = sum(map(len, held[1])) // 4
            return pa.RecordBatch.from_pylist([{"file": name, "part": part, "number": number, "tokens": tokens}])

        for batch in slices(batches, "text"):
            held[0].extend(batch.column("doc_id").to_pylist())
            held[1].extend(ids + end for ids in encoder.encode(batch.column("text").cast(pa.binary()).to_pylist()))
            if sum(map(len, held[1])) >= 4 * FILE_TOKENS:
                yield store_file()
                number += 1
                held = ([], [])
        if held[0]:
            yield store_file()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "file string, part long, number long, tokens long").checkpoint()


def read_documents(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """What the token files hold, one row per document.

    Returns ``doc_id``, ``start`` (token ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit integers.
    Without documents there are no files, and no rows.
    """
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                found = TokenFile(content.as_buffer())
                ends = found.ends.all()
                starts = np.concatenate([[0], ends])[: len(ends)]
                sums = [zlib.crc32(found.ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                columns = [[os.path.basename(path.as_py())] * len(ends), found.doc_ids(), starts, ends - starts, sums]
                kinds = [pa.string(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["file", "doc_id", "at", "n_tokens", "ids_crc32"])

    parts = files.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", (F.sum("tokens").over(W.orderBy("part")) - F.col("tokens")).alias("before"))
    within = F.sum("tokens").over(W.partitionBy("part").orderBy("number")) - F.col("tokens")
    places = files.withColumn("within", within).join(parts, "part").select("file", (F.col("before") + F.col("within")).alias("first"))
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select("path", "content")
    rows = stored.mapInArrow(run, "file string, doc_id long, at long, n_tokens long, ids_crc32 long")
    return rows.join(places, "file").select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all ``documents`` to the shared folder and read them back."""
    folder = f"{shared_root(spark)}/tokens-{uuid4().hex}"
    files = write(read(spark, data_dir, "documents", "doc_id", "text"), folder, tokenizer_text())
    return read_documents(spark, folder, files)
