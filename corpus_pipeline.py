"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote. All but the last return the
columns of the documents table, whatever other columns it has. Documents with a
null or empty text stay through all of them and end as a sequence's end mark;
rows that occur twice stay or go together, and so do rows with a null id, except
that the stages which compare documents leave those rows as they are.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm import packing, queries, secret_scan, simhash, substring_dedup, toxicity
from examlens.session import materialized


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Columns that stages work with; any other only comes along.
USED = {"doc_id", "text", "lang", "source", "n_chars"}


def keeps_columns(stage: Stage) -> Stage:
    """Give columns that only come along other names for the stage, so that none clashes with one it makes."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        apart = [c if c in USED else f"other_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*apart), sf_dir).toDF(*docs.columns)

    return run


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    labels = queries.table(spark, sf_dir, "labels").where(~queries.held_out())
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.where(F.col("score") < queries.TOXIC_FROM).select(docs.columns)


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle=3, max_distance=2)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


@keeps_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document already has."""
    clean = substring_dedup.drop_repeated_lines(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@keeps_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials by a mark."""
    clean = secret_scan.redact(docs, queries.secrets_in(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and place it, ids included, in sequences of 1024 tokens."""
    pieces = packing.token_pieces(docs, queries.tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return packing.pack(pieces, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_lines", drop_repeated_lines),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before it wrote."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name)
    return docs
