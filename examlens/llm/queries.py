"""The operators applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm import alignment, bpe, embedding_dedup, language_id, packing, repeats, secret_scan, simhash, substring_dedup, topk, toxicity, url_filter

# Chance of being toxic from which a document is called toxic.
TOXIC_FROM = 0.3
# Host, path and verdict of the urls with a fixed decision.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The description of a public tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that an earlier document or line already has."""
    docs = substring_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return docs.select("doc_id", "text", "removed_spans", F.size("removed_spans").alias("n_removed"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9, with one kept per group."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learnt from labels that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host and path, the longest rule that fits them, and whether to keep the page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, folder, "pages"), rules)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return topk.top_k(vectors.where("vec_id % 50 = 0"), vectors)


def secrets_in(docs: DataFrame) -> DataFrame:
    """Secrets of documents: a source owns them, and its texts in one language are a repository."""
    return secret_scan.find_secrets(docs, F.col("source"), F.struct("source", "lang"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document: counts by base kind, all spans, and a digest of the base ones."""
    docs = table(spark, folder, "documents")
    names = F.array(*(F.lit(k) for k in secret_scan.KINDS))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,live:boolean>>")
    found = secrets_in(docs)
    spans = F.coalesce("spans", none)
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in secret_scan.BASE),
        F.sha2(told(F.filter(spans, lambda s: s["kind"] < len(secret_scan.BASE))), 256).alias("base_sha256"),
        told(spans).alias("spans"), F.size(F.filter(spans, lambda s: s["live"])).alias("n_live"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link at two differing bits or fewer."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's word-level BPE ids and of the text they decode to."""
    coded = bpe.encode_decode(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document smaller ids repeat in strings of 50 bytes, and a digest of the rest."""
    kept = repeats.drop_repeats(table(spark, folder, "documents"), length=50)
    left = F.octet_length("kept").cast("long")
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - left).alias("n_removed"), F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces stand in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), capacity=1024)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens line up between two tokenizers, scored by how many documents link the same pairs."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    postings, documents = alignment.align(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), model)
    return alignment.scores(postings, documents).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("digest").alias("groups_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the documents; the others are held out."""
    docs = table(spark, folder, "documents")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.fit(docs.where(~out))
    return language_id.identify(docs.select("doc_id", "text"), model).select("doc_id", out.alias("held_out"), "lang_pred", "score")
