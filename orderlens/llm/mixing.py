"""Mixing document sources to target weights.

The mix is planned in words.  Each source gets a target (:func:`targets`), and
its documents are put in a random order and read from the start, again from
the start when the target exceeds the source, until the target is reached.
This stream is cut into blocks.  Output shards share the blocks so that every
shard is a random sample of the whole mix with exact totals: a binary tree
halves the shards, and at each node a multivariate hypergeometric draw says how
many blocks of each source go left (:func:`split_quotas`).  A shard then takes
its own disjoint range of every source's stream and shuffles it locally.

Only the list of sources and the quotas (sources x shards) are gathered
anywhere; documents are ordered and cut in groups of bounded size, however
large their source is.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.llm.tables import read
from orderlens.llm.words import word_count, word_range

WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 256
SHARD_WORDS = 8_000_000
GROUP_DOCS = 20_000


def targets(sizes: DataFrame) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, get the weights 5, 2, 1, repeating, and share 150 % of all words by
    weight.  No source gives more than twice its size; what it can't give is
    shared again by weight among the others.  Returns ``source``, ``docs``,
    ``source_size``, ``number`` (position in the order) and ``target``.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    numbered = sources.withColumn("number", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") - 1) % len(WEIGHTS) + 1)
    most = MOST_REPEATS * F.col("source_size")
    # From the source that fills up first: the words per unit of weight that are
    # left for a source and those after it, when all before it are full.
    by_level = W.orderBy(most / weight, "number")
    before = F.coalesce(F.sum(most).over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    after = F.sum(weight).over(by_level.rowsBetween(0, W.unboundedFollowing))
    everything = W.partitionBy()
    level = (SHARE_OF_ALL * F.sum("source_size").over(everything) - before) / after
    ranked = numbered.select("*", weight.alias("weight"), most.alias("most"), level.alias("level"))
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(final * F.col("weight"), F.col("most")))
    return ranked.select("source", "docs", "source_size", "number", target.alias("target"))


def hypergeometric(good: Column, total: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``good`` items are among ``drawn`` of ``total``, as the quantile at ``uniform``.

    Sums the probabilities, each from the one before, over ten standard
    deviations around the mean.
    """
    good, total, drawn = (x.cast("double") for x in (good, total, drawn))
    mean = drawn * good / F.greatest(total, F.lit(1.0))
    spread = 10 + 10 * F.sqrt(mean * (1 - good / F.greatest(total, F.lit(1.0))))
    low = F.greatest(F.lit(0.0), drawn - total + good, F.floor(mean - spread).cast("double"))
    high = F.least(good, drawn, F.ceil(mean + spread).cast("double"))

    def following(p: Column, x: Column) -> Column:
        return p * (good - x) * (drawn - x) / ((x + 1) * (total - good - drawn + x + 1))

    values = F.sequence(low.cast("long"), high.cast("long"))
    mass = F.aggregate(
        values,
        F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum")),
        lambda s, x: F.struct(following(s["p"], x).alias("p"), (s["sum"] + s["p"]).alias("sum")),
        lambda s: s["sum"],
    )
    return F.aggregate(
        values,
        F.struct(F.lit(1.0).alias("p"), (uniform * mass).alias("left"), low.cast("long").alias("x")),
        lambda s, x: F.struct(following(s["p"], x).alias("p"), (s["left"] - s["p"]).alias("left"), F.when(s["left"] > 0, x).otherwise(s["x"]).alias("x")),
        lambda s: s["x"],
    )


def split_quotas(quotas: DataFrame, levels: int, seed: int = 0) -> DataFrame:
    """Split each source's blocks among ``2 ** levels`` shards.

    ``quotas`` has ``number`` and ``blocks``.  Every node of the tree sends
    half of its blocks, drawn without regard to their source, to the left.
    Returns ``shard``, ``number`` and ``blocks``, without empty entries.
    """
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), F.col("number").cast("long"), F.col("blocks").cast("long")).where("blocks > 0")
    for level in range(levels):
        lists = nodes.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("number", "blocks"))).alias("all"), F.sum("blocks").alias("n"))

        def send_left(state: Column, item: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "shard", item["number"]), F.lit(1 << 52)) / float(1 << 52)
            drawn = hypergeometric(item["blocks"], state["rest"], state["room"], chance)
            return F.transform(
                F.array(drawn),
                lambda left: F.struct(
                    (state["rest"] - item["blocks"]).alias("rest"),
                    (state["room"] - left).alias("room"),
                    F.concat(state["sent"], F.array(F.struct(item["number"].alias("number"), left.alias("left"), (item["blocks"] - left).alias("right")))).alias("sent"),
                ),
            )[0]

        empty = F.from_json(F.lit("[]"), "array<struct<number:bigint,left:bigint,right:bigint>>")
        start = F.struct(F.col("n").alias("rest"), F.floor(F.col("n") / 2).alias("room"), empty.alias("sent"))
        sent = lists.select("shard", F.explode(F.aggregate("all", start, send_left, lambda s: s["sent"])).alias("to"))
        sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("to.left").alias("blocks")), F.struct(F.lit(1).alias("side"), F.col("to.right").alias("blocks"))))
        nodes = sent.select("shard", "to.number", sides.alias("half")).select((F.col("shard") * 2 + F.col("half.side")).alias("shard"), "number", F.col("half.blocks").alias("blocks")).where("blocks > 0")
    return nodes


def mix(sizes: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of documents.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words).  Returns the
    sources with their targets, and the pieces of the mix: ``shard``,
    ``position`` (sorts a shard into its shuffled order), ``doc_id``,
    ``first_word`` and ``words``.  Most pieces are whole documents; only a
    document at the end of a source's or a shard's share is cut.  Documents
    without words or id give no piece.  The same input and seed give the same
    mix.
    """
    sizes = sizes.select("doc_id", "source", "size").where("doc_id is not null").checkpoint()
    sources = targets(sizes).withColumn("taken", F.round("target").cast("long")).checkpoint()
    total = sources.agg(F.sum("taken")).first()[0] or 0
    levels = ceil(log2(max(1, total / SHARD_WORDS)))
    quotas = split_quotas(sources.select("number", F.ceil(F.col("taken") / BLOCK_WORDS).alias("blocks")), levels, seed).checkpoint()
    shares = _shares(quotas, sources, levels)
    stream = _stream(sizes, sources, seed, levels)
    start, end = F.greatest("start", "share_start"), F.least("end", "share_end")
    joined = stream.join(shares, ["number", "cell"]).where((start < end) & (F.floor(start / F.col("width")) == F.col("cell")))
    pieces = joined.select(
        "shard",
        F.xxhash64(F.lit(seed), "shard", "doc_id", "start").alias("position"),
        "doc_id",
        (start - F.col("start")).alias("first_word"),
        (end - start).alias("words"),
    )
    return sources, pieces


def _cells(start: str, end: str) -> Column:
    """Numbers of the equally wide cells of a source's stream that a range touches."""
    return F.explode(F.sequence(F.floor(F.col(start) / F.col("width")), F.floor((F.col(end) - 1) / F.col("width"))))


def _width(levels: int) -> Column:
    return F.greatest(F.ceil(F.col("taken") / (1 << levels)), F.lit(BLOCK_WORDS)).alias("width")


def _shares(quotas: DataFrame, sources: DataFrame, levels: int) -> DataFrame:
    """The range of every source's stream that each shard takes, by cell."""
    until = F.sum("blocks").over(W.partitionBy("number").orderBy("shard")) * BLOCK_WORDS
    ranges = quotas.select("number", "shard", until.alias("until"), (until - F.col("blocks") * BLOCK_WORDS).alias("share_start"))
    known = ranges.join(sources.select("number", "taken", _width(levels)), "number")
    ends = known.select("number", "shard", "share_start", F.least("until", "taken").alias("share_end"), "width")
    return ends.select("number", "shard", "share_start", "share_end", _cells("share_start", "share_end").alias("cell"))


def _stream(sizes: DataFrame, sources: DataFrame, seed: int, levels: int) -> DataFrame:
    """Where documents lie in their source's stream: a random order, repeated until the target is reached."""
    known = sizes.where("size > 0").join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    group = F.pmod(order, F.ceil(F.col("docs") / GROUP_DOCS))
    known = known.select("doc_id", "size", "number", "source_size", "taken", _width(levels), order.alias("order"), group.alias("group"))
    groups = known.groupBy("number", "group").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(W.partitionBy("number").orderBy("group")) - F.col("words")
    groups = groups.select("number", "group", before.alias("before"))
    within = F.sum("size").over(W.partitionBy("number", "group").orderBy("order", "doc_id").rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    placed = known.withColumn("within", within).join(groups, ["number", "group"])
    rounds = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("taken") / F.col("source_size")), F.lit(1)).cast("int") - 1))
    start = F.col("round") * F.col("source_size") + F.col("before") + F.col("within")
    read_in = placed.withColumn("round", rounds).withColumn("start", start).where("start < taken")
    ranges = read_in.withColumn("end", F.least(F.col("start") + F.col("size"), F.col("taken")))
    return ranges.select("doc_id", "number", "start", "end", "width", _cells("start", "end").alias("cell"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix as rows, with all columns of ``docs`` and ``first_word``.

    A document that is taken twice appears twice; one that the mix cuts has
    only the words taken, joined by blanks, and ``n_chars`` follows if present.
    ``first_word`` is the place in the document of the first word taken.  The
    rows are in order: shard by shard, each shuffled.
    """
    _, pieces = mix(docs.select("doc_id", "source", word_count().alias("size")), seed)
    taken = pieces.select("doc_id", "first_word", F.col("words").alias("_words"), F.col("shard").alias("_shard"), F.col("position").alias("_position"))
    # By range, so that a shard is spread over several tasks and stays in one run of files.
    rows = docs.join(taken, "doc_id").repartitionByRange("_shard", "_position").sortWithinPartitions("_shard", "_position")
    whole = F.col("_words") == word_count()
    rows = rows.withColumn("text", F.when(whole, F.col("text")).otherwise(word_range("text", "first_word", "_words")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns, "first_word")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each of all ``documents`` the mix takes, next to its source's target."""
    docs = read(spark, data_dir, "documents", "doc_id", "source", "text")
    sizes = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    sources, pieces = mix(sizes)
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("words"))
    known = sources.select(F.col("source").alias("of"), "source_size", "target")
    rows = sizes.join(known, F.col("source").eqNullSafe(F.col("of")), "left").join(taken, "doc_id", "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).alias("taken"))
