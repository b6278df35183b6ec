"""From raw documents to token ids: filter, de-duplicate, decontaminate, anonymize, encode.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage before it kept, and
returns documents with the same columns; the last one returns token ids instead of texts. Documents
come from ``documents.parquet`` in ``sf_dir``, benchmark items from ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.byte_bpe import encode_texts, share_ranks
from pedalflow.llm.decontamination import mark_contaminated
from pedalflow.llm.near_duplicates import near_duplicate_classes
from pedalflow.llm.pii_surrogates import replace_personal_data
from pedalflow.llm.quality_outliers import fit_outlier_limits, judge_quality, with_statistics
from pedalflow.session import run_folder


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """Documents as one column ``_document``, beside the columns that an operator reads.

    Operators add columns of their own; what the user's columns are called does not matter then.
    """
    return docs.select(F.struct(*docs.columns).alias("_document"), *used)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. They are stored with their statistics, which are read often.

    A null text has no words and goes; a null lang or source counts as one of its own.
    """
    stored = f"{run_folder(spark, 'quality')}/statistics"
    with_statistics(packed(docs, "text", "lang", "source")).drop("text").write.parquet(stored)
    statistics = spark.read.parquet(stored)
    return judge_quality(statistics, fit_outlier_limits(statistics)).where("kept").select("_document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Rows are told apart by a number of their own, stored with them: a doc_id may be missing or repeated.
    """
    stored = f"{run_folder(spark, 'rows')}/documents"
    packed(docs, "doc_id").withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), F.col("_document.text").alias("text")))
    classes = classes.select(F.col("doc_id").alias("_row"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = rows.select("_row", "doc_id").join(classes, "_row").groupBy("class_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select("_document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages. One with a null or empty text has none and stays."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return mark_contaminated(packed(docs, "text"), benchmark).where("NOT contaminated").select("_document.*")


def anonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data. A null text stays null.

    The surrogates' key is drawn for this run and not kept.
    """
    rest = docs.drop("text")
    anonymous = replace_personal_data(docs.select(F.struct(*rest.columns).alias("_document"), "text"))
    return anonymous.select("text", "_document.*").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, as 32-bit integers; none for a null text."""
    return encode_texts(docs, share_ranks(spark)).drop("text")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", anonymize),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each one's result stored before the next reads it."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
