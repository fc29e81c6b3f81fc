"""The corpus pipeline on made-up documents with odd rows and clashing columns, and the columns of every query."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from examlens.llm import queries
from test_operators import prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: toxic ones, near copies, a shared passage, a credential, null and repeated rows."""
    rng = random.Random(8)
    passage = prose(rng, 70)
    texts = {i: prose(rng, rng.randint(20, 90)) + (" blockhead" if i % 4 == 0 else "") for i in range(300)}
    texts |= {301: texts[1], 302: texts[2] + "\n" + passage, 303: texts[3] + "\n" + passage, 304: None, 305: "", 306: f"{prose(rng, 30)} password=hunter2{rng.randint(100, 999)}x"}
    rows = [(i, t, "en", f"src{i % 9}", len(t or ""), 0.5, "own", i, "own") for i, t in texts.items()]
    rows += [rows[5], (None, prose(rng, 50), None, None, None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, removed_spans string, span_id long, secret_spans string"
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    vectors = [(i, np.random.default_rng(i).normal(size=6).tolist()) for i in range(60)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{path}/embeddings.parquet")
    spark.createDataFrame([(1, "http://a.net/es/x"), (2, None)], "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    return path, texts, passage


def test_stages_keep_clean_documents_and_all_columns(spark, corpus):
    path, texts, passage = corpus
    docs = queries.table(spark, path, "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialized(stage(spark, kept, path), name)
        assert kept.columns == docs.columns and [f.dataType for f in kept.schema] == [f.dataType for f in docs.schema]
    rows = kept.collect()
    got = {r["doc_id"]: r for r in rows}
    assert all(r["score"] in (0.5, None) and r["removed_spans"] in ("own", None) and r["span_id"] == r["doc_id"] for r in rows)
    toxic = {i for i in range(300) if i % 4 == 0}
    assert len(toxic & set(got)) < 0.1 * len(toxic) and len(set(texts) - toxic - set(got)) < 12
    assert 301 not in got and None in got and 304 in got and passage in got[302]["text"] and passage not in got[303]["text"]
    assert "hunter2" not in got[306]["text"] and all(r["n_chars"] == len(r["text"]) for r in rows if r["text"] is not None)
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, path)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(got)


COLUMNS = {
    "similar_embeddings": "vec_id n_links component_id kept", "toxic_documents": "doc_id held_out score predicted",
    "url_verdicts": "page_id host path rule verdict", "nearest_embeddings": "query_id rank vec_id score",
    "document_secrets": "doc_id n_assign n_access n_hex base_sha256 spans", "similar_documents": "doc_id fingerprint component_id",
    "word_tokens": "doc_id n_tokens ids_sha256 decoded_sha256", "without_repeats": "doc_id n_bytes n_removed n_spans kept_sha256",
    "training_sequences": "doc_id piece start length ids_crc32 sequence_id offset", "document_languages": "doc_id held_out lang_pred score",
    "aligned_tokens": "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_query_columns(spark, corpus, name):
    result = getattr(queries, name)(spark, corpus[0])
    columns = COLUMNS[name].split()
    assert result.columns[: len(columns)] == columns
    digests = [c for c in columns if c.endswith("sha256")]
    assert all(r[c] == "" or len(r[c]) == 64 for r in result.select(*map(F.col, digests)).collect() for c in digests)
