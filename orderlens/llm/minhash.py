"""Near-duplicate documents by one-permutation MinHash.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more.  The steps:

1. One pass over the texts hashes every document's shingle set and derives a
   signature: the hash range is cut into bins, each bin keeps its smallest
   hash, and an empty bin borrows from the first filled bin in a random order
   of its own (optimal densification, Shrivastava 2017).
2. Documents with equal sets become one entry, so groups of copies cost one
   row from here on.
3. Bands of the signature put entries into buckets.  In a bucket, members are
   compared with a hub only (a star), never all with all.  The first hub is the
   member that shares most buckets with others: the original of many copies.
4. Buckets whose members still fall into different components mostly hold
   documents that share a frequent passage.  Most of these are ruled out by the
   number of their shingles that occur in any other component.  The others are
   compared in blocks with all documents that could link two components.
5. Every link is confirmed on the full shingle sets.

With 50 bands of 6 values a pair at the threshold shares no bucket with
probability (1 - 0.75^6)^50, about 1 in 18,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import slices
from orderlens.llm.components import connected_components
from orderlens.llm.shingles import fold, mix, shingle_sets
from orderlens.llm.tables import read
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

BANDS, ROWS = 50, 6
BINS = BANDS * ROWS
THRESHOLD_PERCENT = 75
STAR_TURNS = 2
BLOCK_DOCS = 512
BLOCK_SHINGLES = 2_000_000
COLUMNS = 4096
FEW_PAIRS = 100_000


def probe_order() -> np.ndarray:
    """Row i lists all bins in the order in which an empty bin i looks for a filled one."""
    return np.random.default_rng(2017).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def band_hashes(shingles: np.ndarray, bounds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bucket keys of each text, one column per band; texts without shingles get meaningless ones."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    bin_of = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    cell = owner * BINS + bin_of.astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    signature, filled = np.zeros(n * BINS, np.uint64), np.zeros(n * BINS, bool)
    signature[cell[first]] = shingles[first]
    filled[cell[first]] = True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(bounds) > 0, BINS))
    for step in range(BINS):
        source = empty - empty % BINS + order[empty % BINS, step]
        hit = filled[source]
        signature[empty[hit]] = signature[source[hit]]
        empty = empty[~hit]
        if not len(empty):
            break
    table = signature.reshape(n, BANDS, ROWS)
    numbers = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
    return fold([numbers, *np.moveaxis(table, 2, 0)])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = probe_order()
    for batch in slices(batches, "text"):
        found, bounds = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist())
        bands = band_hashes(found, bounds, order).view(np.int64)
        columns = [
            batch.column("doc_id"),
            np.diff(bounds),
            _sums(mix(found), bounds),
            _sums(mix(~found), bounds),
            pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * BANDS, bands.ravel()),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_shingles", "key_1", "key_2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found, bounds = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist())
        sets = pa.ListArray.from_arrays(bounds.astype(np.int32), found.view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc", "shingles"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of near-duplicates of every document.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable by links) and ``kept`` (true for
    the document that stands for its component).  Null, empty and wordless
    texts have no shingles and stand alone.  A row without an id links with
    nothing, has a null component and is kept.  Rows that share an id count as
    one document that links with whatever either text links with.
    """
    docs = docs.select("doc_id", "text")
    profiles = docs.mapInArrow(_profiles, "doc_id long, n_shingles long, key_1 long, key_2 long, bands array<long>").checkpoint()
    entries = (
        profiles.where("doc_id is not null and n_shingles > 0")
        .groupBy("key_1", "key_2")
        .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    members = _shared_buckets(entries)
    wanted = members.select(F.col("doc").alias("doc_id")).distinct()
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc long, shingles array<long>").checkpoint()
    components = _linked(members, sets)
    found = entries.select("key_1", "key_2", "doc").join(components, entries["doc"] == components["node"], "left")
    found = found.select("key_1", "key_2", F.coalesce("component_id", "doc").alias("component_id"))
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    joined = profiles.drop("bands").join(found, ["key_1", "key_2"], "left")
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _shared_buckets(entries: DataFrame) -> DataFrame:
    """Bucket memberships in buckets with at least two entries.

    ``fame`` is the number of entries that a document meets in all its buckets.
    """
    placed = entries.select(F.explode("bands").alias("bucket"), "doc", "n")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    found = placed.join(shared, "bucket").groupBy("doc", "n").agg(F.collect_list("bucket").alias("buckets"), F.sum("members").alias("fame")).checkpoint()
    return found.select(F.explode("buckets").alias("bucket"), "doc", "n", "fame")


def _linked(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Components (node, component_id) of the entries that share buckets."""
    components = connected_components(members.select(F.col("doc").alias("a"), F.col("doc").alias("b")).limit(0))
    members = members.withColumns({"component": F.col("doc"), "size": F.lit(1).cast("long")})
    for turn in range(STAR_TURNS):
        components = _with_links(components, _confirmed(_star_candidates(members, turn), sets))
        sizes = components.groupBy("component_id").agg(F.count("*").alias("members"))
        known = components.join(sizes, "component_id")
        members = members.drop("component", "size").join(known, members["doc"] == known["node"], "left").select(
            "bucket", "doc", "n", "fame", F.coalesce("component_id", "doc").alias("component"), F.coalesce("members", F.lit(1)).alias("size")
        )
        members = _spanning(members, "bucket").checkpoint()
        if members.isEmpty():
            return components
    members = _possible(members, sets)
    return components if members.isEmpty() else _with_links(components, _links_in_blocks(members, sets))


def _with_links(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components after adding links between their documents."""
    links = links.checkpoint()
    if links.isEmpty():
        return components
    return connected_components(components.select(F.col("node").alias("a"), F.col("component_id").alias("b")).union(links))


def _spanning(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs in more than one component."""
    spread = rows.groupBy(key).agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    return rows.join(spread.where("lo < hi").select(key), key)


def _possible(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Memberships of documents that may have a partner in another component.

    No partner there shares more shingles than occur in other components.
    """
    docs = members.select("doc", "component").distinct()
    shingles = sets.join(docs, "doc").select("doc", "component", F.explode("shingles").alias("shingle"))
    common = _spanning(shingles, "shingle").groupBy("doc").agg(F.count("*").alias("common"))
    members = members.join(common, "doc").where(100 * F.col("common") >= THRESHOLD_PERCENT * F.col("n"))
    return _spanning(members, "bucket").checkpoint()


def _star_candidates(members: DataFrame, turn: int) -> DataFrame:
    """Pairs of members with hubs of their buckets.

    Hubs come from the largest component of a bucket, so that only members
    outside it are compared.  Every member meets one hub, the first of those in
    all its buckets: this joins most of a large group at the cost of one pair
    for each member.  Pairs whose sizes rule out the threshold are left out.
    """
    order = F.col("fame") if turn == 0 else F.xxhash64("doc", F.lit(turn))
    hubs = members.groupBy("bucket").agg(F.max(F.struct("size", order.alias("order"), "doc", "n", "component")).alias("hub"))
    reachable = 100 * F.least("n", "hub.n") >= THRESHOLD_PERCENT * F.greatest("n", "hub.n")
    met = members.join(hubs, "bucket").where((F.col("component") != F.col("hub.component")) & reachable)
    met = met.groupBy("doc").agg(F.max("hub").alias("hub"))
    return met.select(F.least("doc", "hub.doc").alias("a"), F.greatest("doc", "hub.doc").alias("b")).distinct()


def _links_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join the components of documents with shared buckets.

    Documents connected by buckets form a group.  Those outside its largest
    component are its outsiders.  A group is cut into blocks of bounded size,
    and each block of outsiders meets every block: a document's shingles travel
    once for each block it meets, not once for each partner.
    """
    first = members.groupBy("bucket").agg(F.min("doc").alias("first"))
    groups = connected_components(members.join(first, "bucket").select(F.col("doc").alias("a"), F.col("first").alias("b")))
    docs = members.select("doc", "n", "component").distinct().join(groups, F.col("doc") == F.col("node"))
    docs = docs.select("doc", "n", "component", F.col("component_id").alias("group")).checkpoint()
    parts = docs.groupBy("group", "component").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"))
    main = F.max(F.struct("docs", "component", "shingles"))

    def blocks(rows: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(rows / BLOCK_DOCS, shingles / BLOCK_SHINGLES)).cast("int")

    parts = parts.groupBy("group").agg(main.alias("main"), F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles")).select(
        "group",
        F.col("main.component").alias("main"),
        blocks(F.col("main.docs"), F.col("main.shingles")).alias("inner"),
        blocks(F.col("docs") - F.col("main.docs"), F.col("shingles") - F.col("main.shingles")).alias("outer"),
    )
    inside, spread = F.col("component") == F.col("main"), F.xxhash64("doc")
    block = F.when(inside, F.col("outer") + F.pmod(spread, "inner")).otherwise(F.pmod(spread, "outer")).cast("int")
    met = F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    dealt = docs.join(parts, "group").select("doc", "component", "group", block.alias("block"), F.explode(F.sequence(F.lit(0), met)).alias("other"))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    return dealt.join(sets, "doc").groupBy("group", "low", "high").applyInArrow(_compare_blocks, "a long, b long")


def _compare_blocks(rows: pa.Table) -> pa.Table:
    """Links between the documents of two blocks, as one link from each linked document to the smallest it reaches."""
    docs, component, block, low, high = (rows.column(c).to_numpy() for c in ("doc", "component", "block", "low", "high"))
    sets = rows.column("shingles").combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    common = shared_shingles(sets.flatten().to_numpy(), sizes, left, right)
    total = sizes[left][:, None] + sizes[right]
    near = (100 * common >= THRESHOLD_PERCENT * (total - common)) & (component[left][:, None] != component[right])
    a, b = np.nonzero(near)
    a, b, root = left[a], right[b], docs.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        if (root == before).all():
            break
    linked = root != docs
    return pa.table({"a": docs[linked], "b": root[linked]})


def shared_shingles(shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of shingles that each left set has in common with each right set, other than itself."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(shingles, kind="stable")
    owner, new = owner[order], np.diff(shingles[order], prepend=shingles[order][:1]) != 0
    code = np.cumsum(new)
    repeated = np.bincount(code)[code] > 1
    owner, code = owner[repeated], code[repeated]
    code = np.cumsum(np.diff(code, prepend=code[:1]) != 0)
    common = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, code[-1] + 1 if len(code) else 0, COLUMNS):
        here = slice(*np.searchsorted(code, [start, start + COLUMNS]))
        has = np.zeros((len(sizes), COLUMNS), np.float32)
        has[owner[here], code[here] - start] = 1
        common += (has[left] @ has[right].T).astype(np.int64)
    return common


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold.

    Few pairs go to the sets, instead of all sets being shuffled.
    """
    pairs = pairs.checkpoint()
    send = F.broadcast if pairs.count() <= FEW_PAIRS else (lambda table: table)
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    sets = sets.join(send(asked), "doc", "left_semi")
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    total = F.size("of_a") + F.size("of_b")
    return (
        left.join(send(pairs), "a")
        .join(right, "b")
        .select("a", "b", common.alias("common"), total.alias("total"))
        .where(100 * F.col("common") >= THRESHOLD_PERCENT * (F.col("total") - F.col("common")))
        .select("a", "b")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all ``documents`` of a folder."""
    return near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"))
