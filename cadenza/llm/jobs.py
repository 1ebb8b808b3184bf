"""Entry points of the corpus operators: ``job(spark, data_dir)`` over the tables in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import decontaminate, ngram_join, packing, page_text, suffix_dedup, token_records, top_k, toxicity, url_filter, warc
from cadenza.session import new_folder
from cadenza.sources.raw import table_path

TOXIC = 0.3
RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """A quarter of all documents, by their id, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    labels = table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.learn(table(spark, data_dir, "documents").select("doc_id", "text"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and toxic words; ``predicted`` marks those from ``TOXIC`` on."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.tag(documents, toxicity_model(spark, data_dir))
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted, "toxic_spans")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token pieces, placed in as few sequences of 1024 tokens as possible."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_path())


def write_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written to record files and read back from them."""
    folder = new_folder(spark, "token-records")
    index = token_records.write_records(table(spark, data_dir, "documents"), folder, tokenizer_path())
    return token_records.read_records(token_records.file_order(index), folder, keep_ids=False)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL with its verdict and the rule behind it, if any."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a WARC archive, as its record reads back."""
    records = warc.archive(table(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0)


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    left = suffix_dedup.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to, and how many it is similar to."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract_text(table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item inside every document, one row per pair."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(documents, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
