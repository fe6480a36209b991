"""Collocations: phrases of two to four words that occur together more than by chance.

Every word starts one window of up to four columns, the word and its next ones
in the same piece of text.  Only these longest windows are counted.  A rollup
over the columns adds them up to the counts of all shorter phrases, because
each occurrence of a phrase is the beginning of exactly one window.

Before that, two and three words in a row are counted in hashed buckets.  What
lies in a bucket below the least count is rare for certain, and so is every
phrase that holds it: windows end there.  This saves most of the work and
changes no result, however full the buckets are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import slices
from orderlens.llm.coded_words import CodedWords, byte_table, coded_words, tallies
from orderlens.llm.shingles import fold, word_hashes
from orderlens.llm.tables import free_unused, read
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

LONGEST = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80
SCALE = 2_000_000
TOP_PHRASES = 2_000
#: Text bytes for each bucket, and the most buckets (as a power of two, 128 MB of bits).
BYTES_PER_BUCKET = 12
MOST_BUCKET_BITS = 30
PIECE_ENDS = b".,;:!?\n\v\f\r"
WINDOW = [f"w{i}" for i in range(1, LONGEST + 1)]


def _sequences(words: CodedWords, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of two and of three words from each word on, by language."""
    names = langs.dictionary_encode()
    hashes, _ = word_hashes(b"\n".join(b"-" + name.encode().hex().encode() for name in names.dictionary.to_pylist()))
    lang = hashes[names.indices.to_numpy()][words.text] if len(hashes) else np.empty(0, np.uint64)
    word = words.hashes[words.codes]
    two = fold([lang, word, np.roll(word, -1)])
    return two, fold([two, np.roll(word, -2)])


def frequent_buckets(docs: DataFrame, least_count: int) -> tuple[np.ndarray, int]:
    """Whether the sequences in each bucket may reach the least count, packed as bits, and the shift from a hash to its bucket."""
    table = byte_table(PIECE_ENDS)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = min(MOST_BUCKET_BITS, max(20, (size // BYTES_PER_BUCKET).bit_length()))
    shift = np.uint64(64 - width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def buckets() -> Iterator[np.ndarray]:
            for batch in slices(batches, "text"):
                words = coded_words(batch.column("text").cast(pa.binary()).to_pylist(), table)
                two, three = _sequences(words, batch.column("lang"))
                yield (two[words.joined] >> shift).astype(np.uint32)
                yield (three[words.joined & np.roll(words.joined, -1)] >> shift).astype(np.uint32)

        for bucket, n in tallies(buckets()):
            yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(n)], ["bucket", "n"])

    full = docs.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    # The executors gather the bits, so that the driver gets 128 MB at most, whatever the input.
    place = F.col("bucket").cast("long") + 1
    blocks = full.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(1 << (width - 3), np.uint8)
    for row in blocks.collect():
        start = (row["block"] - 1) * len(row["bits"])
        bits[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits, int(shift)


def windows(docs: DataFrame, least_count: int) -> DataFrame:
    """The longest windows of ``lang`` and ``text`` with their count ``n``, several rows for some.

    Words after the end of a piece, or after a rare sequence, are empty.
    """
    table = byte_table(PIECE_ENDS)
    shared = docs.sparkSession.sparkContext.broadcast(frequent_buckets(docs, least_count))
    free_unused(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, shift = shared.value

        def frequent(hashes: np.ndarray) -> np.ndarray:
            bucket = hashes >> np.uint64(shift)
            return (bits[bucket >> np.uint64(3)] >> (bucket & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        for batch in slices(batches, "text"):
            words = coded_words(batch.column("text").cast(pa.binary()).to_pylist(), table)
            if not len(words.codes):
                continue
            two, three = _sequences(words, batch.column("lang"))
            pair = words.joined & frequent(two)
            triple = pair & np.roll(words.joined, -1) & frequent(three)
            follows = [pair, triple, np.roll(triple, -1)]
            langs = batch.column("lang").dictionary_encode()
            key, goes_on = langs.indices.to_numpy()[words.text].astype(np.int64), np.ones(len(pair), bool)
            columns = []
            for i in range(LONGEST):
                # Positions near the end of the slice never go on, so that the wrap of roll stays unseen.
                column = np.where(goes_on, np.roll(words.codes, -i), -1)
                columns.append(column)
                # Renumbering keeps the key of two columns within 64 bits.
                key = np.unique(key * (len(words.distinct) + 1) + column + 1, return_inverse=True)[1]
                if i < len(follows):
                    goes_on = goes_on & follows[i]
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            texts = words.distinct.cast(pa.large_string())
            found = [langs.dictionary.take(pa.array(langs.indices.to_numpy()[words.text[at]])).cast(pa.string())]
            for column in columns:
                taken = column[at]
                found.append(texts.take(pa.array(taken, mask=taken < 0)).cast(pa.string()).fill_null(""))
            yield pa.RecordBatch.from_arrays([*found, pa.array(n)], ["lang", *WINDOW, "n"])

    return docs.mapInArrow(cut, f"lang string, {', '.join(f'{w} string' for w in WINDOW)}, n long")


def phrase_counts(docs: DataFrame, least_count: int) -> DataFrame:
    """``lang``, ``phrase`` (an array of up to four words) and its occurrences ``f``, from the least count on.

    The empty phrase holds the number of all words of the language.
    """
    level = LONGEST - F.length(F.regexp_replace(F.bin(F.grouping_id()), "0", ""))
    # Windows are counted first, so that the rollup multiplies distinct ones only.
    counted = windows(docs, least_count).groupBy("lang", *WINDOW).agg(F.sum("n").alias("n"))
    sums = counted.rollup("lang", *WINDOW).agg(F.sum("n").alias("f"), level.cast("int").alias("words"))
    whole = F.array(F.lit("."), *WINDOW)[F.col("words")] != ""
    kept = sums.where((F.col("words") == 0) | ((F.col("words") > 0) & whole & (F.col("f") >= least_count)))
    return kept.select("lang", F.slice(F.array(*WINDOW), F.lit(1), F.col("words")).alias("phrase"), "f")


def scored_phrases(counts: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Phrases of two words and more with their weakest cut, without those that a longer phrase covers.

    ``a``, ``l`` and ``r`` are the occurrences of the phrase and of its two
    parts.  A phrase is covered when a longer one that holds it occurs at least
    ``covered_percent`` as often.  A longer one by a single word suffices to
    tell, as it occurs no less than any that holds it in turn.
    """
    size = F.size("phrase")
    long = counts.where(size > 1)
    cuts = long.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("phrase", F.lit(1), F.col("k")), "right": F.slice("phrase", F.col("k") + 1, size - F.col("k"))})
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    score = F.call_function("div", exact("a") * F.lit(SCALE), exact("l") + exact("r"))
    best = cuts.withColumn("cut", F.struct(score.alias("score"), "k", "l", "r")).groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut"))
    inner = F.array(F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))
    longer = counts.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    covered = 100 * exact("longer") >= covered_percent * exact("a")
    left = best.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    return left.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of every language by score, with the number ``n`` of all its words.

    ``docs`` has ``lang`` and ``text``; further columns are ignored.  A null
    text is empty and a null language is ``und``.  Equal scores are ordered by
    count and then by the bytes of the phrase.  Languages without a phrase that
    occurs often enough have no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # Stored once, because several joins read it.
    counts = phrase_counts(docs, least_count).checkpoint()
    order: list[Column] = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = scored_phrases(counts).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = counts.where(F.size("phrase") == 0).select("lang", F.col("f").alias("n"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of all ``documents``, per language."""
    return collocations(read(spark, data_dir, "documents", "lang", "text"))
