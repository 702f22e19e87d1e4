"""Shards hold every row once, in gapless slots, and grow without reshuffling."""

from __future__ import annotations

from collections import Counter

from cellarbook.llm import sharding
from cellarbook.session import new_table_path


def test_all_rows_once_in_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 300)
    rows = [(i, f"text {i} é", i % 3) for i in range(400)] + [(5, None, 1), (None, "x", None), (7, "same", 1), (7, "same", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    written = [sharding.write_shards(docs, new_table_path(spark, "t"), 8, seed=3).collect() for _ in range(2)]
    assert Counter(tuple(r.document) for r in written[0]) == Counter(rows)
    shards = {k: sorted((r.slot, r.document.doc_id or 0) for r in written[0] if r.shard == k) for k in range(8)}
    for slots in shards.values():
        assert [s for s, _ in slots] == list(range(len(slots)))
    assert any([i for _, i in slots] != sorted(i for _, i in slots) for slots in shards.values())
    key = lambda r: (r.shard, r.slot, r.document.doc_id or 0, r.document.text or "")
    assert sorted(map(key, written[0])) == sorted(map(key, written[1]))


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(5000)
    moved = ids.select(sharding.shard_of(ids.id, 8).alias("old"), sharding.shard_of(ids.id, 9).alias("new"))
    assert moved.where("old <> new and new <> 8").count() == 0
    assert min(r["count"] for r in moved.groupBy("new").count().collect()) > 400


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.write_shards(docs, new_table_path(spark, "t")).count() == 0
