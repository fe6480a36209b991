"""Approximate nearest neighbours: a pruned graph per shard, searched with a beam.

Vectors are dealt into shards of about 2,000 by a hash, and each shard gets a
graph (:mod:`orderlens.llm.graph`).  Every block of queries visits every shard;
a shard answers with its nearest vectors, ranked by exact distance, and the
best over all shards are kept.  Measured against brute force on random
64-component vectors with large groups of near-copies, over 95 % of the true ten
nearest are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.llm import graph
from orderlens.llm.tables import read
from orderlens.llm.vectors import comparable
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

SHARD_ROWS = 2_000
QUERY_ROWS = 1_000
BEAM = 96


def _usable(vectors: DataFrame) -> DataFrame:
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(comparable() & F.col("vec_id").isNotNull())


def build_index(vectors: DataFrame, most: int) -> DataFrame:
    """One graph per shard of the distinct vectors in ``vec_id`` / ``embedding``.

    Equal vectors are one entry with their ``most`` smallest ids, all that a
    search for fewer than ``most`` neighbours can return.  Null, zero and
    non-finite vectors are left out.
    """
    rank = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    entries = _usable(vectors).withColumn("rank", rank).where(F.col("rank") <= most).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    entries = entries.checkpoint()
    shards = -(-entries.count() // SHARD_ROWS) or 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort(rows["ids"].str[0].to_numpy())]
        points = np.stack(rows["embedding"])
        links, starts = graph.build(points)
        found = {
            "length": points.shape[1], "shard": rows["shard"].iloc[0], "ids": rows["ids"].tolist(),
            "vectors": points.tobytes(), "links": links.astype(np.int32).tobytes(), "starts": starts.tolist(),
        }
        return pd.DataFrame([found])

    dealt = entries.withColumns({"length": F.size("embedding"), "shard": F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int")})
    schema = "length int, shard int, ids array<array<long>>, vectors binary, links binary, starts array<long>"
    return dealt.groupBy("length", "shard").applyInPandas(build, schema).checkpoint()


def search_index(index: DataFrame, queries: DataFrame, nearest: int) -> DataFrame:
    """The ``nearest`` neighbours found for every row of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id``
    and ``score``, the distance in double precision.  A vector is no neighbour
    of the query with its own id.  Queries that are null, zero or not finite
    give no rows; where there are fewer candidates, all are returned.
    """
    queries = _usable(queries)
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    asked = queries.groupBy(F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    asked = asked.agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))
    places = index.select("length", "shard")
    asked = asked.join(places, "length")
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                vectors = np.frombuffer(row.vectors).reshape(-1, row.length)
                links = np.frombuffer(row.links, np.int32).reshape(len(vectors), -1)
                names = np.array([q["vec_id"] for q in row.asked])
                points = np.stack([q["embedding"] for q in row.asked])
                met = graph.search(vectors, links, np.asarray(row.starts), points, BEAM)
                parts = []
                for name, point, ids in zip(names, points, met):
                    ids = ids[ids >= 0]
                    score = np.sqrt(((vectors[ids] - point) ** 2).sum(axis=1))
                    copies = [row.ids[i] for i in ids]
                    found = pd.DataFrame({"query_id": name, "vec_id": np.concatenate(copies), "score": np.repeat(score, list(map(len, copies)))})
                    parts.append(found[found["vec_id"] != name].sort_values(["score", "vec_id"]).head(nearest))
                yield pd.concat(parts)

    found = held.join(asked, ["length", "shard", "block"]).mapInPandas(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth of all ``embeddings``."""
    vectors = read(spark, data_dir, "embeddings", "vec_id", "embedding")
    return search_index(build_index(vectors, most=11), vectors.where("vec_id % 100 = 0"), nearest=10)
