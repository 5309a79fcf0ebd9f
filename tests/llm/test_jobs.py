"""Every job over a folder of tables: its columns and what it gives for empty tables."""

from __future__ import annotations

import corpus_pipeline
import pytest

from barlake.llm import (
    decontaminate,
    html_text,
    line_chunks,
    manifest,
    mixing,
    nearest,
    ngram_join,
    packing,
    prefix_trie,
    repeated_passages,
    token_counts,
    toxicity,
    warc,
)

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}
JOBS = {
    html_text.page_texts: {"page_id", "url", "text", "n_chars"},
    token_counts.document_tokens: {"doc_id", "n_bytes", "n_tokens", "over_limit"},
    ngram_join.document_groups: {"doc_id", "n_shingles", "component_id"},
    nearest.embedding_neighbours: {"query_id", "rank", "vec_id", "score"},
    line_chunks.documents_without_repeats: {"doc_id"},
    repeated_passages.document_passages: {"doc_id"},
    warc.archive_pages: {"page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"},
    decontaminate.document_leaks: {"doc_id"},
    mixing.mix_documents: {"doc_id", "size", "source_size", "target", "taken"},
    toxicity.document_toxicity: {"doc_id", "held_out", "score", "predicted"},
    packing.packed_documents: {"doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"},
    manifest.audit_lower_cased_copy: {"doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"},
    prefix_trie.shared_openings: {"conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"},
    corpus_pipeline.run: {"doc_id", "text"},
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: f"{job.__module__.rsplit('.', 1)[-1]}.{job.__name__}")
def test_job_on_empty_tables(spark, scratch, job):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    result = job(spark, scratch)
    assert set(result.columns) >= JOBS[job]
    assert result.count() == 0


def test_pipeline_without_labels_rejects_nothing(spark, scratch):
    for name, schema in TABLES.items():
        rows = [(i, f"text number {i} " + " ".join(f"w{i}x{k}" for k in range(30)), "en", "s", 1) for i in range(20)]
        spark.createDataFrame(rows if name == "documents" else [], schema).write.parquet(f"{scratch}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == 20
