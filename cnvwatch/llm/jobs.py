"""Jobs that apply each operator to its whole table. Each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvwatch.llm.contamination import find_test_passages
from cnvwatch.llm.fingerprints import fingerprint_components
from cnvwatch.llm.language import identify_language, train_language_model
from cnvwatch.llm.license_scan import find_licenses
from cnvwatch.llm.line_templates import drop_recurring_lines
from cnvwatch.llm.near_duplicates import near_duplicate_classes
from cnvwatch.llm.page_text import extract_page_text
from cnvwatch.llm.resampling import resample_towards
from cnvwatch.llm.secret_scan import BASE_RULES, find_secrets
from cnvwatch.llm.tokenizer import decode_tokens, encode_texts
from cnvwatch.llm.url_filter import judge_urls, train_url_model
from cnvwatch.llm.vector_search import nearest_vectors


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_page_text(read(spark, tables_dir, "pages"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, how many of each base kind, and a digest to compare scans by."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    base = [rule.kind for rule in BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        F.sha2(joined(F.filter("secrets", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token numbers and of the text decoded from them."""
    encoded = encode_texts(read(spark, tables_dir, "documents"), packed=True)
    n_tokens = F.size("token_ids").cast("bigint")
    hashed = encoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("token_bytes", 256).alias("ids_sha256"), "token_ids")
    decoded = decode_tokens(hashed, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are marked as held out."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = train_language_model(docs.where("not held_out"))
    return identify_language(docs, model, keep=("doc_id", "held_out"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicate_classes(read(spark, tables_dir, "documents"))


def document_test_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and in how many of its items."""
    found = find_test_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, run: n + run.end - run.start)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license phrases and notices of every document."""
    found = find_licenses(read(spark, tables_dir, "documents"))
    base = F.transform("places", lambda p: p.label)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.get("places", F.lit(0)).start.alias("first_word"),
        F.try_element_at("places", F.lit(-1)).start.alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, "notices")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.col("share")).alias("score"),
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    cleaned = drop_recurring_lines(read(spark, tables_dir, "documents"))
    return cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block the address of every page."""
    pages = read(spark, tables_dir, "pages")
    return judge_urls(pages, train_url_model(pages))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark; every document comes with its weight."""
    return resample_towards(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of documents that nearly equal fingerprints connect."""
    return fingerprint_components(read(spark, tables_dir, "documents"))
