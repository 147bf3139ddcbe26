"""From raw documents to training tokens: each stage works on all that the stage before it kept.

A stage takes the session, the documents and the folder of the tables. Stages
are (name, function) pairs, so a job can run them one at a time and keep each
one's result; `run` applies them all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvwatch.llm.contamination import find_test_passages
from cnvwatch.llm.language import UNKNOWN, identify_language, train_language_model
from cnvwatch.llm.line_templates import drop_recurring_lines
from cnvwatch.llm.near_duplicates import without_near_copies
from cnvwatch.llm.tokenizer import encode_texts
from cnvwatch.session import shared_root


def as_rows(docs: DataFrame) -> DataFrame:
    """The text of every document beside its other columns in one, so that they can't clash with those of a result."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def from_rows(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Such rows with the columns of `docs` again."""
    return rows.select("text", "row.*").select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    model = train_language_model(docs)
    return from_rows(identify_language(as_rows(docs), model, keep=("text", "row")).where(F.col("lang_pred") != UNKNOWN), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without boilerplate lines; those that held nothing else go."""
    cleaned = drop_recurring_lines(as_rows(docs)).where(r"n_dropped = 0 or text rlike '\\S'")
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    return from_rows(cleaned.withColumn("row", F.col("row").withField("n_chars", n_chars)), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each class of near copies."""
    return without_near_copies(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    tests = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return from_rows(find_test_passages(as_rows(docs), tests, keep=("text", "row")).where("size(hits) = 0"), docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token numbers of every document."""
    return encode_texts(docs).withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_test_passages),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
