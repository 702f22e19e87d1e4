"""The whole pipeline keeps the training order, and stages leave other columns alone."""

from __future__ import annotations

import corpus_pipeline
from cellarbook.llm.line_dedup import cleaned_documents
from cellarbook.llm.mixing import mixed_documents
from cellarbook.llm.near_duplicates import without_near_duplicates


def test_planned_order_survives_storage(spark, data_dir, monkeypatch):
    """The rows come back as the mix planned them, whatever the number of files."""
    planned, write = [], corpus_pipeline.stored

    def several_files(df, name):
        if name == "source_mix":
            planned.extend((r.doc_id, r.text) for r in df.collect())
        return write(df, name)

    monkeypatch.setattr(corpus_pipeline, "stored", several_files)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = corpus_pipeline.run(spark, str(data_dir / "sf0.001")).orderBy("mix_position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.mix_position for r in rows] == list(range(len(planned)))
    assert [(r.doc_id, r.text) for r in rows] == planned
    assert all(r.restored for r in rows)
    repeats = {}
    for r in rows:
        repeats.setdefault((r.doc_id, r.text), set()).add(tuple(r.piece_ids))
    assert any(len(ways) > 1 for ways in repeats.values())


def test_clashing_columns_come_back_unchanged(spark):
    names = ["row_key", "line_doc", "removed_lines", "mix_key", "position", "row", "key", "doc", "drop", "left"]
    rows = [(i, f"own text number {i} of many words", f"s{i % 3}", *[f"{n} {i}" for n in names]) for i in range(30)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for stage in (cleaned_documents, without_near_duplicates, mixed_documents):
        found = stage(table)
        assert found.columns == table.columns
        assert {tuple(r) for r in found.collect()} <= set(rows)
