"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one, where a cosine of 0.93 is a distance of
0.374.  A table of hashes projects a vector onto random directions and cuts
each projection into cells (Datar et al. 2004); vectors that share all cells of
a table share a bucket.  All pairs in a bucket are checked by their exact
cosine with matrix products, in blocks of bounded size, and only sums leave a
task: how many vectors each one links with, and one edge per vector towards
the smallest id it is connected to.  A pair that shares several buckets counts
in the first table only.

With 24 tables of 6 projections a pair at the threshold shares no bucket with a
probability below 1 in 1,000, one at 0.97 below 1 in 10^6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.tables import read
from orderlens.llm.vectors import comparable, matrix
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

THRESHOLD = 0.93
TABLES, PROJECTIONS, CELL = 24, 6, 1.5
BLOCK_ROWS = 1_000


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """One bucket code per vector and table."""
    random = np.random.default_rng(vectors.shape[1])
    directions = random.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = np.floor((unit @ directions + random.uniform(0, CELL, TABLES * PROJECTIONS)) / CELL).astype(np.int64)
    weights = random.integers(1, 2**62, PROJECTIONS) * 2 + 1
    return (cells.reshape(len(vectors), TABLES, PROJECTIONS) * weights).sum(axis=2) + np.arange(TABLES)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            codes = bucket_codes(matrix(rows.column("embedding")))
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * TABLES, codes.ravel())
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "codes"])


def linked_in_block(ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, copies: np.ndarray, table: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector and the smallest id it is connected to, from pairs of a ``left`` with a ``right`` row."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(unit[left] @ unit[right].T >= THRESHOLD)
    a, b = left[a], right[b]
    once = (a != b) & ((ids[a] < ids[b]) | ~np.isin(a, right) | ~np.isin(b, left))
    a, b = a[once], b[once]
    new = np.ones(len(a), bool)
    for earlier in range(table):
        new &= codes[a, earlier] != codes[b, earlier]
    links = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        if (root == before).all():
            return links.astype(np.int64), root


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the rows of each pair of blocks; the rows of one pair follow each other."""
    held: list[pa.RecordBatch] = []

    def groups(last: bool) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        keys = np.stack([rows.column(c).to_numpy() for c in ("bucket", "first", "second")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(rows)]
        held[:] = [] if last else [rows.slice(cuts[-2])]
        cuts = cuts if last else cuts[:-1]
        if len(cuts) < 2:
            return
        done = rows.slice(0, cuts[-1])
        ids, table, block, copies = (done.column(c).to_numpy() for c in ("vec_id", "table", "block", "copies"))
        codes, first, second = matrix_of_codes(done.column("codes")), keys[1], keys[2]
        links, roots = np.zeros(len(done), np.int64), ids.copy()
        sizes = done.column("embedding").value_lengths().to_numpy()
        values, starts = done.column("embedding").flatten().to_numpy().astype(np.float64), np.r_[0, np.cumsum(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                own = slice(a, b)
                left, right = np.flatnonzero(block[own] == first[a]), np.flatnonzero(block[own] == second[a])
                vectors = values[starts[a] : starts[b]].reshape(b - a, -1)
                links[own], roots[own] = linked_in_block(ids[own], vectors, codes[own], copies[own], int(table[a]), left, right)
        found = (links > 0) | (roots != ids)
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, links, roots)], ["vec_id", "links", "root"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= 4 * BLOCK_ROWS:
            yield from groups(last=False)
    if held:
        yield from groups(last=True)


def matrix_of_codes(column: pa.Array) -> np.ndarray:
    """The bucket codes of all rows, one column per table."""
    return column.flatten().to_numpy().reshape(len(column), TABLES)


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Links between vectors of equal label with a cosine of 0.93 or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row
    per input row: ``vec_id``, ``n_links`` (other vectors it links with),
    ``component_id`` (smallest id reachable by links) and ``kept``.  A null
    label, and a vector that is null, zero or not finite, links with nothing;
    nor do vectors of different length.  Equal vectors are compared once.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = vectors.where(comparable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    entries = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    schema = f"label {vectors.schema['label'].dataType.simpleString()}, embedding {vectors.schema['embedding'].dataType.simpleString()}, vec_id long, copies long, codes array<long>"
    coded = entries.mapInArrow(_coded, schema).checkpoint()
    placed = coded.select("vec_id", "label", F.size("embedding").alias("length"), F.posexplode("codes").alias("table", "code"))
    placed = placed.select("vec_id", "table", F.xxhash64("label", "length", "table", "code").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    rows = placed.join(shared, "bucket").withColumn("block", block)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("other", other).select("vec_id", "table", "bucket", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    keys = ["bucket", "first", "second"]
    dealt = rows.join(coded.drop("label"), "vec_id").repartition(*keys).sortWithinPartitions(*keys)
    found = dealt.mapInArrow(_compared, "vec_id long, links long, root long").checkpoint()
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = coded.select("vec_id", "label", "embedding", "copies").join(counts, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
    known = known.select(
        "label", "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    linked = usable.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~(comparable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()))
    rows = linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return rows.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all ``embeddings``."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
