"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else separates words.  One-, two- and
three-letter sequences are hashed into a fixed number of buckets, so a model
is a matrix of log probabilities (buckets x languages) of a few megabytes that
travels to every task.  Texts are scored many at a time: their n-grams form a
sparse matrix (texts x buckets) that is multiplied with the model, one language
after another, so memory depends neither on the languages nor on a text's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import slices
from orderlens.llm.tables import read
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

BUCKETS = 1 << 16
TEXTS_PER_LANGUAGE = 4_000
MOST_LANGUAGES = 500
UNKNOWN = "und"
TRAINING_TASKS = 8
_PIECE = 1 << 15


@dataclass
class LanguageModel:
    """Learned languages and, per n-gram bucket, their log probabilities; the last row holds the log priors."""

    languages: list[str]
    weights: np.ndarray


def letter_table() -> np.ndarray:
    """Lower-case form of every letter of the basic plane; 0 for any other character."""
    codes = np.zeros(1 << 16, np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            codes[code] = ord(low) if len(low) == 1 else code
    return codes


def ngram_buckets(texts: list[str], letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the one-, two- and three-letter sequences of texts, and the number of each one's text.

    Long texts are cut and short ones joined, so that a turn covers about ``_PIECE`` characters.
    """
    held, owners, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text), _PIECE):
            held.append(text[at : at + _PIECE])
            owners.append(number)
            size += len(held[-1])
            if size >= _PIECE:
                yield _joined_buckets(held, owners, letters)
                held, owners, size = [], [], 0
    if held:
        yield _joined_buckets(held, owners, letters)


def _joined_buckets(pieces: list[str], owners: list[int], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("\n".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < len(letters), letters[np.minimum(codes, len(letters) - 1)], 0)
    codes = np.concatenate([[0], codes, [0, 0]]).astype(np.uint32)
    owner = np.repeat(np.array(owners, np.int32), [len(piece) + 1 for piece in pieces])
    owner = np.concatenate([owner[:1], owner, owner[-1:]])
    needed = np.r_[True, (codes[1:] > 0) | (codes[:-1] > 0)]
    codes, owner = codes[needed], owner[needed]
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ np.uint32(0x55555555)) * np.uint32(0x85EBCA6B) + one[1:]
    three = (two[:-1] ^ np.uint32(0x33333333)) * np.uint32(0xC2B2AE35) + one[2:]
    filled = codes > 0
    paired, middle = filled[:-1] | filled[1:], filled[1:-1]
    grams = np.concatenate([one[filled], two[paired], three[middle]])
    # A pair belongs to the text of its letter; the blank between two texts may count for either.
    of_pair = np.where(filled[:-1], owner[:-1], owner[1:])
    return (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16), np.concatenate([owner[filled], of_pair[paired], owner[1:-1][middle]])


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on ``doc_id``, ``text`` and ``lang``.

    Rows with a null in any of the three are ignored.  At most about
    ``texts_per_language`` texts of a language are used, chosen by a hash of
    their id.  More than ``MOST_LANGUAGES`` different labels raise an error:
    such a column holds no languages, and the model would not stay small.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    counts = labelled.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(counts) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different languages")
    sizes = {row["lang"]: row["count"] for row in sorted(counts, key=lambda row: row["lang"])}
    languages = list(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32))
    shares = spark.createDataFrame([(k, i, texts_per_language / n) for i, (k, n) in enumerate(sizes.items())], "lang string, number int, share double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("number", "text")
    letters = letter_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in slices(batches, "text"):
            numbers = batch.column("number").to_numpy()
            for grams, owner in ngram_buckets(batch.column("text").to_pylist(), letters):
                np.add.at(table, (numbers[owner], grams), 1)
        number, bucket = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (number, bucket, table[number, bucket])], ["number", "bucket", "n"])

    # All tasks look for the texts; only those found move to the few that count them.
    found = sample.repartition(TRAINING_TASKS).mapInArrow(count, "number long, bucket long, n long").groupBy("number", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[found["bucket"].to_numpy(), found["number"].to_numpy()] += found["n"].to_numpy()
    priors = np.array(list(sizes.values()), float)
    weights = np.vstack([np.log(table / table.sum(axis=0)), np.log(priors / priors.sum())])
    return LanguageModel(languages, weights.astype(np.float32))


def classifier(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """Column function giving a text's most probable language and its posterior probability.

    The result is a struct of ``lang_pred`` and ``score``.  A text that is
    null, has no letters, or meets a model without languages gets ``und`` with
    score 0.
    """
    shared = spark.sparkContext.broadcast((model.languages, np.ascontiguousarray(model.weights.T), letter_table()))

    def classify(texts: pd.Series) -> pd.DataFrame:
        languages, weights, letters = shared.value
        known = [text or "" for text in texts]
        lettered = np.array([any(map(str.isalpha, text)) for text in known], bool)
        if not languages or not lettered.any():
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(known), "score": [0.0] * len(known)})
        total = np.repeat(weights[:, -1:].astype(float), len(known), axis=1)
        for grams, owner in ngram_buckets(known, letters):
            first = owner.min()
            for scores, row in zip(total, weights):
                added = np.bincount(owner - first, row[grams])
                scores[first : first + len(added)] += added
        top = total.argmax(axis=0)
        score = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
        return pd.DataFrame({"lang_pred": np.where(lettered, np.array(languages, object)[top], UNKNOWN), "score": np.where(lettered, score, 0.0)})

    return F.pandas_udf(classify, "lang_pred string, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from the two thirds that are not held out."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = train(docs.where(~is_held_out()))
    found = docs.select("doc_id", classifier(spark, model)("text").alias("found"))
    return found.select("doc_id", is_held_out().alias("held_out"), "found.lang_pred", "found.score")
