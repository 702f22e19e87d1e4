"""Raw-table loads: cleaning, upsert semantics, replay and split loads."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from cellarbook.operators import incremental
from cellarbook.session import new_table_path, storage_root
from cellarbook.sources.buckets import BucketedTable
from cellarbook.streaming.raw_upsert import upsert_stream

FEED = "id string, fetched_at timestamp, run_id bigint, position int, data string"
T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _t(hours):
    return T0 + dt.timedelta(hours=hours)


def _feed(spark):
    # Documents are made up for the test; one is deliberately truncated JSON.
    rows = [
        ("a", _t(0), 1, 0, '{"id":"a","v":1}'),
        ("b", _t(0), 1, 1, '{"id":"b","v":1}'),
        ("a", _t(0), 1, 2, '{"id":"a","v":2}'),       # later arrival in the same run wins
        (None, _t(0), 1, 3, '{"v":9}'),
        ("", _t(0), 1, 4, '{"v":9}'),
        ("None", _t(0), 1, 5, '{"v":9}'),
        ("b", _t(1), 2, 0, '{"id":"b","v":2'),         # truncated text is kept as it is
        ("c", _t(1), 2, 1, '{"id":"c","v":1}'),
        ("c", _t(1), 2, 1, '{"id":"c","v":1}'),        # replayed row
    ]
    return spark.createDataFrame(rows, FEED)


def _table(spark):
    return BucketedTable(spark, new_table_path(spark, f"raw-test-{uuid.uuid4().hex}"))


def _state(df):
    return sorted((r["id"], r["data"], r["last_processed_at"]) for r in df.collect())


def test_load_keeps_last_arrival_and_counts_dropped_ids(spark):
    table = _table(spark)
    report = incremental.load_commerce_batch(table, _feed(spark), dt.datetime.now(dt.timezone.utc))
    assert report.dropped_ids == 3
    got = {r["id"]: r["data"] for r in table.read().collect()}
    assert got == {"a": '{"id":"a","v":2}', "b": '{"id":"b","v":2', "c": '{"id":"c","v":1}'}
    assert table.read().columns == incremental.RAW_COLUMNS


def test_replaying_everything_changes_nothing(spark):
    table = _table(spark)
    feed = _feed(spark)
    incremental.load_commerce_batch(table, feed, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    first = table.read().collect()
    incremental.load_commerce_batch(table, feed, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))
    again = table.read().collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_two_loads_equal_one_full_load(spark):
    feed = _feed(spark)
    now = dt.datetime.now(dt.timezone.utc)
    split = _table(spark)
    incremental.load_commerce_batch(split, feed.filter(F.col("run_id") == 1), now)
    incremental.load_commerce_batch(split, feed, now)
    full = _table(spark)
    incremental.load_commerce_batch(full, feed, now)
    assert _state(split.read()) == _state(full.read())


def test_runs_in_any_order_give_the_same_table(spark):
    """Late runs are neither lost nor do they replace what was fetched after them."""
    feed = _feed(spark)
    now = dt.datetime.now(dt.timezone.utc)
    full, late = _table(spark), _table(spark)
    incremental.load_commerce_batch(full, feed, now)
    for part in ("run_id = 2", "run_id = 1 and position > 0", "run_id = 1 and position = 0"):
        incremental.load_commerce_batch(late, feed.filter(part), now)
    assert _state(late.read()) == _state(full.read())


def test_load_can_be_rerun_after_a_crash_before_the_manifest(spark, monkeypatch):
    table, feed = _table(spark), _feed(spark)
    now = dt.datetime.now(dt.timezone.utc)
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", None)  # the write of the manifest line fails
        try:
            incremental.load_commerce_batch(table, feed, now)
        except TypeError:
            pass
    assert table.read() is None
    incremental.load_commerce_batch(table, feed, now)
    assert table.read().count() == 3


def test_documents_of_a_load_are_written_once(spark):
    """No copy of the documents is stored beside the table."""
    folder = Path(storage_root(spark)) / "cellarbook"
    table, before = _table(spark), set(folder.glob("*"))
    for part in ("run_id = 1", "run_id = 2"):
        incremental.load_commerce_batch(table, _feed(spark).filter(part), dt.datetime.now(dt.timezone.utc))
    assert set(folder.glob("*")) - before == {Path(table.root)}
    assert table.read().count() == 3


def test_stream_of_single_files_and_new_checkpoint(spark, tmp_path):
    feed = _feed(spark)
    landing = str(tmp_path / "landing")
    for run in (2, 1):
        feed.filter(F.col("run_id") == run).repartition(4).write.mode("append").parquet(landing)
    full, table = _table(spark), _table(spark)
    incremental.load_commerce_batch(full, feed, dt.datetime.now(dt.timezone.utc))
    for checkpoint in ("first", "second"):
        upsert_stream(spark, landing, table, str(tmp_path / checkpoint), max_files_per_trigger=1).awaitTermination()
        assert _state(table.read()) == _state(full.read())


def test_median_fetch_time_is_exact(spark):
    feed = _feed(spark)
    times = sorted(r.fetched_at for r in feed.collect())
    cut = incremental.median_fetch_time(feed)
    assert feed.filter(F.col("fetched_at") <= incremental.instant(cut)).count() == sum(t <= times[4] for t in times)


def test_upsert_replaces_whole_rows_and_never_deletes(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30)], "id string, v int")
    out = incremental.upsert(target, batch, ["id"])
    assert sorted(map(tuple, out.collect())) == [("a", 1), ("b", 20), ("c", 30)]


def test_upsert_matches_null_keys(spark):
    target = spark.createDataFrame([(None, 1), ("b", 2)], "id string, v int")
    batch = spark.createDataFrame([(None, 10)], "id string, v int")
    out = incremental.upsert(target, batch, ["id"])
    assert sorted(map(tuple, out.collect()), key=repr) == [("b", 2), (None, 10)]
