"""Tests for the corpus pipeline on known duplicate and toxic documents. The toxic text is synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from revledger.llm.packing import assemble_sequences
from revledger.llm.runtime import materialize
from tests.compare import collect_tuples
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
)

PASSAGE = generate_text(1, 51, vocabulary=100)
CLEAN = {seed: generate_text(seed, 80) for seed in range(100, 200)}
TOXIC = {
    seed: f"{generate_text(seed, 80)} you stupid idiot" for seed in range(200, 220)
}
DUPLICATES = {300: CLEAN[100].replace(" ", "", 3), 301: CLEAN[101]}
NEAR_DUPLICATES = {310: f"{CLEAN[102]} the end", 311: f"foreword {CLEAN[102]}"}
SHARED_PASSAGE_DOCS = {
    seed: f"{generate_text(seed, 80)}{separator}{PASSAGE}"
    for seed, separator in [(320, "\n"), (321, " ")]
}


@pytest.fixture
def tables(tmp_path) -> str:
    labels = {"doc_id": [*CLEAN, *TOXIC], "toxic": [0] * len(CLEAN) + [1] * len(TOXIC)}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, tables):
    expected_docs = CLEAN | TOXIC | DUPLICATES | NEAR_DUPLICATES | SHARED_PASSAGE_DOCS
    docs_df = make_corpus(spark, [*EDGE_CASE_ROWS, *expected_docs.items()]).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    for (name, stage), removed_docs in zip(
        corpus_pipeline.STAGES, [TOXIC, DUPLICATES, NEAR_DUPLICATES, {}]
    ):
        docs_df = materialize(stage(spark, docs_df, tables), name)
        expected_docs = {
            doc_id: text
            for doc_id, text in expected_docs.items()
            if doc_id not in removed_docs
        }
        assert docs_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS, "n_chars"]
        assert {
            row.doc_id for row in docs_df.filter("doc_id >= 100").collect()
        } == expected_docs.keys()

    rows = docs_df.filter("doc_id >= 100").collect()
    assert all(
        row.text == expected_docs[row.doc_id].removesuffix(PASSAGE) for row in rows
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    assert (
        corpus_pipeline.packed(spark, docs_df, tables).filter("start = 0").count()
        == docs_df.count()
    )


def test_empty_corpus(spark, tables):
    make_corpus(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []


@pytest.fixture
def started(spark, tables, monkeypatch) -> list[str]:
    """Record the stages started in a two-stage pipeline whose second stage fails on its first write."""
    make_corpus(spark, [*CLEAN.items(), *DUPLICATES.items()]).write.parquet(
        f"{tables}/documents.parquet"
    )
    started_stages = []

    def dedup_stage(spark, docs_df, sf_dir):
        started_stages.append("distinct")
        return corpus_pipeline.without_exact_copies(spark, docs_df, sf_dir)

    def pack_stage(spark, docs_df, sf_dir):
        started_stages.append("packed")
        chunks_df = corpus_pipeline.packed(spark, docs_df, sf_dir)
        return (
            chunks_df.filter("assert_true(doc_id != 150, 'stopped') IS NULL")
            if len(started_stages) == 2
            else chunks_df
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("distinct", dedup_stage), ("packed", pack_stage)]
    )
    return started_stages


def test_failed_run_resumes_unless_input_changed(spark, tables, started, capsys):
    def run_pipeline(target: str) -> None:
        corpus_pipeline.main(
            [tables, f"{tables}/{target}", "--work-dir", f"{tables}/work"]
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("first")
    run_pipeline("first")
    assert started == ["distinct", "packed", "packed"]
    resumed_df = spark.read.parquet(f"{tables}/first")
    expected_df = assemble_sequences(corpus_pipeline.run(spark, tables))
    assert sorted(collect_tuples(resumed_df.select("ids"))) == sorted(
        collect_tuples(expected_df.select("ids"))
    )

    make_corpus(spark, [(1, "one more")]).write.parquet(
        f"{tables}/documents.parquet", mode="append"
    )
    run_pipeline("second")
    assert re.findall(r"distinct: (\d+) rows", capsys.readouterr().out) == [
        "100",
        "100",
        "101",
    ]


def test_fails_fast_if_output_path_exists(tables, started):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([tables, tables])
    assert not started
