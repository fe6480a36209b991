"""From raw documents to packed training samples.

Each stage takes the documents that the one before it kept:

1. language: documents without a recognisable language go;
2. near_duplicates: one document of each group of near-copies stays;
3. mixture: sources are taken to their target weights, some documents twice;
4. packing: documents are packed into training samples of permitted lengths.

Every stage's result is stored as Parquet in the session's shared folder, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.language import UNKNOWN, classifier, train
from orderlens.llm.minhash import near_duplicates
from orderlens.llm.mixing import mixed_documents
from orderlens.llm.packing import pack_texts
from orderlens.llm.tokens import tokenizer_text
from orderlens.sources.storage import shared_root

LEAST_LANGUAGE_SCORE = 0.5
#: Columns that the stages work with; all others travel in one struct, so their names cannot clash.
OWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars", "first_word")


def folded(docs: DataFrame) -> DataFrame:
    """The documents with all columns that no stage uses in ``others``."""
    used = [name for name in docs.columns if name in OWN_COLUMNS]
    others = [F.col(f"`{name}`") for name in docs.columns if name not in OWN_COLUMNS]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None)).alias("others"))


def unfolded(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Columns of documents as they were before :func:`folded`."""
    return docs.select(*[name if name in OWN_COLUMNS else F.col("others").getField(name).alias(name) for name in columns])


def distinct_rows(docs: DataFrame) -> DataFrame:
    """The documents without repeated rows, and a ``row_id`` of their own.

    It is the ``doc_id``, except where different texts share one: there it is a
    hash of both.
    """
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id").checkpoint()
    if shared.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    single = docs.join(shared, "doc_id", "left_anti").withColumn("row_id", F.col("doc_id"))
    several = docs.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(several.withColumn("row_id", F.xxhash64("doc_id", "text")))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model recognises; it learns from the labelled ones.

    Without any labelled document there is no language to tell apart, and every
    text with letters stays.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = classifier(spark, model)("text")
    known = folded(docs).withColumn("found", found).where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    return unfolded(known, docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = distinct_rows(folded(docs))
    found = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"))
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias("row_id"))
    return unfolded(rows.join(dropped, "row_id", "left_anti"), docs.columns)


def weighted_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources in the amounts of their target weights.

    ``first_word`` is added, in place of a column of that name.
    """
    columns = [name for name in docs.columns if name != "first_word"]
    rows = distinct_rows(folded(docs.select(*[f"`{name}`" for name in columns]))).withColumnsRenamed({"doc_id": "own_id", "row_id": "doc_id"})
    mixed = mixed_documents(rows).drop("doc_id").withColumnRenamed("own_id", "doc_id")
    return unfolded(mixed, [*columns, "first_word"])


def packed_samples(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts of the training samples, and where each comes from and lies in its sample."""
    return pack_texts(docs, tokenizer_text())


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("mixture", weighted_mixture),
    ("packing", packed_samples),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-{uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
