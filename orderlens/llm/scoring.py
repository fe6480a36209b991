"""How probable a text is under a language model of pairs of words.

The model holds quantised counts of adjacent words in a log-frequency Bloom
filter.  The probability of a word mixes its share after the previous word with
its share in all texts.  New pairs come about as often as those that occurred
once.  That much is taken in equal parts from the counts of all pairs, and goes
to words by their share in all texts, for previous words of each frequency.

Exact counts of single words are needed as well.  Those of frequent words, of
which there can only be so many, travel to all tasks; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import slices
from orderlens.llm.coded_words import CodedWords, byte_table, coded_words, tallies
from orderlens.llm.count_filter import CountFilter, block_bytes, block_of, share_filter
from orderlens.llm.shingles import fold
from orderlens.llm.tables import read
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

FREQUENT_SHARE = 2.0**-20
LONGEST_FREQUENT_WORD = 64
TOKENS_PER_BLOCK = 1 << 19
SLICE_BYTES = 1 << 20
LEVELS = 63
#: The last bits of a key say how frequent the previous word is, or that there is none.
ALONE = np.uint64(63)
END_HASH = np.uint64(0x51ED270B0A1F39C1)


@dataclass
class FrequentWords:
    """Exact counts of words that make up a fixed share of all tokens, and of the end of a text."""

    words: pa.Array
    counts: np.ndarray
    ends: int
    tokens: int
    distinct: int

    def find(self, words: CodedWords) -> np.ndarray:
        """Count of each distinct word and, last, of the end; -1 for words that are not frequent."""
        at = pc.fill_null(pc.index_in(words.distinct, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        return np.append(np.where(at < 0, -1, np.append(self.counts, 0)[at]), self.ends)


@dataclass
class Tokens:
    """The words and ends of some texts: the code of each and of the one before, and the number of its text."""

    code: np.ndarray
    before: np.ndarray
    text: np.ndarray
    hashes: np.ndarray

    def pairs(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the distinct pairs, and the number of the pair that each token ends."""
        size = len(self.hashes)
        pair, which = np.unique(self.before * size + self.code, return_inverse=True)
        before, code = np.divmod(pair, size)
        level = np.frexp(np.maximum(counts[before], 0).astype(float))[1].astype(np.uint64)
        return fold([self.hashes[before], self.hashes[code]]) & ~ALONE | level, which


def tokens_of(words: CodedWords, texts: int) -> Tokens:
    """Tokens of texts: their words, with an end after each text and before the first."""
    end = len(words.distinct)
    code = np.full(len(words.codes) + texts, end, np.int64)
    code[np.arange(len(words.codes)) + words.text] = words.codes
    text = np.repeat(np.arange(texts), np.bincount(words.text, minlength=texts) + 1)
    return Tokens(code, np.concatenate([[end], code[:-1]]), text, np.append(words.hashes, END_HASH))


def _texts(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, CodedWords]]:
    table = byte_table(b"")
    for batch in slices(batches, "text", limit):
        yield batch, coded_words(batch.column("text").cast(pa.binary()).to_pylist(), table)


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` in ``text``, with A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _texts(batches, 4 * SLICE_BYTES):
            n = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays([words.distinct.cast(pa.large_string()).cast(pa.string()), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(vocabulary: DataFrame, texts: int) -> FrequentWords:
    """The words that make up ``FREQUENT_SHARE`` of all tokens or more: about a million at most."""
    words, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = words + texts
    short = F.octet_length("word") <= LONGEST_FREQUENT_WORD
    found = vocabulary.where((F.col("n") >= tokens * FREQUENT_SHARE) & short).toArrow()
    held = found.column("word").combine_chunks().cast(pa.binary()).cast(pa.large_binary())
    return FrequentWords(held, found.column("n").to_numpy().astype(np.int64), texts, tokens, distinct + (texts > 0))


@dataclass
class PairModel:
    """Frequent words and the filter; after previous words of each frequency, what each pair's count loses and new pairs get."""

    frequent: Broadcast
    filter: CountFilter
    discount: np.ndarray
    new: np.ndarray

    def score(self, words: CodedWords, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each text, and the exact counts of its distinct words (-1: not frequent)."""
        frequent = self.frequent.value
        tokens, exact = tokens_of(words, texts), frequent.find(words)
        keys, which = tokens.pairs(exact)
        rare = np.flatnonzero(exact < 0)
        found = self.filter.counts(np.concatenate([keys, tokens.hashes[rare] | ALONE]))
        counts = exact.astype(float)
        counts[rare] = found[len(keys) :]
        before = counts[tokens.before]
        own = (counts[tokens.code] + 1) / (frequent.tokens + frequent.distinct + 1)
        level = (keys & ALONE).astype(np.int64)[which]
        new = np.where(before > 0, self.new[level], 1)
        share = np.where(before > 0, np.maximum(0, found[which] - self.discount[level]) / np.maximum(before, 1), 0)
        return np.bincount(tokens.text, np.log10(np.minimum(1, share + new * own)), texts), exact


def train(docs: DataFrame, vocabulary: DataFrame) -> PairModel:
    """Learn from all ``docs`` (``text``) and their stored :func:`word_counts`."""
    spark = docs.sparkSession
    frequent = frequent_words(vocabulary, docs.count())
    shared = spark.sparkContext.broadcast(frequent)
    prefix = max(0, ceil(log2(max(1, frequent.tokens) / TOKENS_PER_BLOCK)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[np.ndarray]:
            for batch, words in _texts(batches):
                tokens, exact = tokens_of(words, len(batch)), shared.value.find(words)
                pairs, which = tokens.pairs(exact)
                yield pairs[which]
                yield tokens.hashes[tokens.code[exact[tokens.code] < 0]] | ALONE

        for key, n in tallies(found()):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (block_of(key, prefix), key.view(np.int64), n)], ["block", "key", "n"])

    def build(part: pa.Table) -> pa.Table:
        key, which = np.unique(part.column("key").to_numpy().view(np.uint64), return_inverse=True)
        n = np.bincount(which, part.column("n").to_numpy())
        level = (key & ALONE).astype(np.int64)
        row = {"block": part.column("block")[0].as_py(), "bits": block_bytes(key, n)}
        weights = {"once": n == 1, "distinct": n > 0, "every": n}
        row |= {name: np.bincount(level, weight, LEVELS + 1).astype(np.int64) for name, weight in weights.items()}
        return pa.Table.from_pylist([row], pa.schema([("block", pa.int64()), ("bits", pa.binary()), *[(name, pa.list_(pa.int64())) for name in weights]]))

    counted = docs.select("text").mapInArrow(keys, "block long, key long, n long").groupBy("block")
    sums = ["once", "distinct", "every"]
    blocks = counted.applyInArrow(build, f"block long, bits binary, {', '.join(f'{name} array<long>' for name in sums)}").checkpoint()
    levels = blocks.select(F.posexplode(F.arrays_zip(*sums)).alias("level", "n")).groupBy("level")
    discount, new = np.zeros(LEVELS + 1), np.ones(LEVELS + 1)
    for level, once, distinct, every in levels.agg(*[F.sum(f"n.{name}") for name in sums]).collect():
        new[level] = (once + 1) / (every + 2)
        discount[level] = once / max(1, distinct)
    return PairModel(shared, share_filter(blocks, prefix), discount, new)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text with a model that learns from the rows where ``learn`` is true.

    Returns the columns of ``docs`` without ``text``, and

    * ``n_tokens`` and ``n_known``: words and one end, and those that occur in
      the texts learned from; ``train_tokens``: all tokens of these texts;
    * ``base_score``: log10 probability by exact counts of single words, each
      count and the number of different tokens raised by one;
    * ``score``: log10 probability by the model.

    These replace columns of the same name.  A null text is empty and has only
    its end.  Without texts to learn from, every token has probability 1.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    others = [c for c in docs.columns if c not in [*new, "text"]]
    vocabulary = word_counts(docs.where(learn)).checkpoint()
    model = train(docs.where(learn), vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = model.frequent.value
        # Each slice reads all shards, so with several of them larger slices pay.
        for batch, words in _texts(batches, SLICE_BYTES * min(4, len(model.filter.shards))):
            texts = len(batch)
            total, exact = model.score(words, texts)
            count = exact[words.codes]
            rare = count < 0
            names = words.distinct.cast(pa.large_string()).cast(pa.string()).take(pa.array(words.codes[rare]))
            ends = np.concatenate([[0], np.cumsum(np.bincount(words.text[rare], minlength=texts))])
            columns = {
                "doc": batch.column("doc"),
                "n_tokens": pa.array(np.bincount(words.text, minlength=texts) + 1),
                "known": pa.array(np.bincount(words.text[count > 0], minlength=texts) + (frequent.ends > 0)),
                "base": pa.array(np.bincount(words.text, np.log10(np.maximum(count, 0) + 1), texts) + np.log10(frequent.ends + 1)),
                "score": pa.array(total),
                "rare": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), names),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rows = docs.select(F.struct(F.lit(0).alias("text"), *others).alias("doc"), "text")
    kind = rows.schema["doc"].dataType.simpleString()
    found = rows.mapInArrow(score, f"doc {kind}, n_tokens long, known long, base double, score double, rare array<string>")
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = found.select("row", F.explode("rare").alias("word")).join(vocabulary, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base"))
    frequent = model.frequent.value
    scale = np.log10(frequent.tokens + frequent.distinct + 1)
    zero = F.lit(0)
    return found.join(rare, "row", "left").select(
        *[F.col("doc")[c].alias(c) for c in others],
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(frequent.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero) - F.col("n_tokens") * float(scale)).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``, learned from the six in seven that are not held out."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)))
    return score_texts(docs, ~F.col("held_out"))
