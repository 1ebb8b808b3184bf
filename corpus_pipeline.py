"""Prepare the documents of a folder for training: filter, de-duplicate, decontaminate and pack them.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)`` and returns the documents
it keeps, with the columns it got; the last returns their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import decontaminate, jobs, ngram_join, packing, suffix_dedup, toxicity
from cadenza.llm.frames import saved


def packed(docs: DataFrame) -> DataFrame:
    """``text`` beside all other columns in one, so that no name clashes with what an operator adds."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row"))


def unpacked(docs: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The ``columns`` of packed documents, with ``new`` values for some."""
    return docs.select(*[new.get(c, F.col("text") if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity tagger scores below the limit."""
    labels = jobs.table(spark, data_dir, "labels").where(~jobs.held_out()).select("doc_id", "toxic")
    model = toxicity.learn(docs.select("doc_id", "text"), labels)
    scored = toxicity.tag(packed(docs), model)
    return unpacked(scored.where(F.col("score") < jobs.TOXIC), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return ngram_join.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once, with ``n_chars`` counted anew.

    A document of which nothing is left goes. A null text becomes empty. Half a character at a cut becomes a replacement character.
    """
    cut = suffix_dedup.remove_repeats(packed(docs)).withColumn("_text", F.make_valid_utf8(F.col("kept").cast("string")))
    left = cut.where((F.size("removed") == 0) | (F.trim("_text") != ""))
    return unpacked(left, docs.columns, text=F.col("_text"), n_chars=F.length("_text").cast("long"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.find_leaks(packed(docs), jobs.table(spark, data_dir, "benchmark"))
    return unpacked(found.where(F.size("leaks") == 0), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces and their places in sequences of 1024 tokens."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``, each written before the next reads it."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
