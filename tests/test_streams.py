"""Streams equal their batch counterparts across split feeds, restarts and late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roomcast.operators.regime import regime_changes
from roomcast.sources import checkpoint_pages, quotes
from roomcast.sources.tables import REGIME_SNAPSHOTS, read_landed
from roomcast.streaming import driver_incremental, quotes_upsert, regime_watch
from roomcast.streaming.epochs import write_epoch
from tests.frames import close_rows, spark_rows


def _split(src: str, folder: str, stem: str, parts: int, order=None) -> list[str]:
    """Write ``src`` into ``parts`` files, in storage order or the given row order."""
    table = pq.read_table(src)
    if order is not None:
        table = table.take(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"{stem}-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def _run(module, spark, feed, table, ckpt, glob):
    module.start(spark, feed, table, ckpt, file_glob=glob, max_files_per_trigger=1) \
        .awaitTermination()


def test_quotes_stream_equals_batch_across_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="quotes-stream-")
    staged = os.path.join(work, "staged")
    feed = os.path.join(work, "feed")
    os.makedirs(staged)
    os.makedirs(feed)
    files = _split(os.path.join(small_dir, "quotes.parquet"), staged, "quotes", 6)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for f in files[:3]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    _run(quotes_upsert, spark, feed, table, ckpt, "quotes-*.parquet")
    for f in files[3:]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    _run(quotes_upsert, spark, feed, table, ckpt, "quotes-*.parquet")  # restart
    _run(quotes_upsert, spark, feed, table, ckpt, "quotes-*.parquet")  # nothing new
    got = quotes_upsert.close_table(spark, table)
    want = quotes.quotes_upsert(read_landed(spark, small_dir, "quotes"))
    cols = want.columns
    ok, why = close_rows(spark_rows(got, cols), spark_rows(want, cols))
    assert ok, why


def test_quotes_merge_is_idempotent_and_order_free(spark, small_dir):
    raw = read_landed(spark, small_dir, "quotes")
    once = quotes.quotes_upsert(raw)
    twice = quotes.quotes_upsert(raw, existing=once)
    shuffled = quotes.quotes_upsert(raw.orderBy(F.rand(7)).repartition(5))
    cols = once.columns
    base = spark_rows(once, cols)
    assert close_rows(spark_rows(twice, cols), base)[0]
    assert close_rows(spark_rows(shuffled, cols), base)[0]


def test_driver_incremental_late_early_page_wins(spark, small_dir):
    work = tempfile.mkdtemp(prefix="driver-stream-")
    src = os.path.join(small_dir, "checkpoint_pages.parquet")
    table = pq.read_table(src)
    years = table.column("page_year").to_pylist()
    # later-ordered pages land first, the earliest pages last
    order = sorted(range(table.num_rows), key=lambda i: -years[i])
    staged = os.path.join(work, "feed")
    os.makedirs(staged)
    _split(src, staged, "checkpoint_pages", 4, order=order)
    out, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    _run(driver_incremental, spark, staged, out, ckpt, "checkpoint_pages-*.parquet")
    got = driver_incremental.driver_table(spark, out)
    want = checkpoint_pages.driver_daily(read_landed(spark, small_dir, "checkpoint_pages"))
    cols = ["market", "date", "value"]
    ok, why = close_rows(spark_rows(got, cols), spark_rows(want, cols))
    assert ok, why


def test_regime_stream_corrects_late_runs(spark, small_dir):
    work = tempfile.mkdtemp(prefix="regime-stream-")
    src = os.path.join(small_dir, "regime_snapshots.parquet")
    staged = os.path.join(work, "feed")
    os.makedirs(staged)
    feed = os.path.join(work, "landed")
    os.makedirs(feed)
    files = _split(src, staged, "regime_snapshots", 5)
    out, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for batch in (files[3:], files[:2], files[2:3]):  # later files land first
        for f in batch:
            os.link(f, os.path.join(feed, os.path.basename(f)))
        _run(regime_watch, spark, feed, out, ckpt, "regime_snapshots-*.parquet")
        regime_watch.compact(spark, out)
    got = regime_watch.change_table(spark, out)
    batch = regime_changes(read_landed(spark, small_dir, "regime_snapshots"))
    want = batch.where("changed").drop("changed")
    cols = ["market", "snapshot_id", "snapshot_ts", "gate", "alerts", "tag"]
    ok, why = close_rows(spark_rows(got, cols), spark_rows(want, cols))
    assert ok, why
    every = regime_watch.change_table(spark, out, every_run=True)
    assert every.count() == batch.count()
    last = regime_watch.last_state(spark, out)
    assert last.count() == batch.select("market").distinct().count()


def test_replayed_batch_changes_nothing(spark, odd_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="replay-"), "closes")
    raw = read_landed(spark, odd_dir, "quotes")
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    write_epoch(quotes.latest_per_key(quotes.clean_close(first)), table, 0)
    write_epoch(quotes.latest_per_key(quotes.clean_close(second)), table, 1)
    once = spark_rows(quotes_upsert.close_table(spark, table), list(quotes.CLOSE_COLUMNS))
    # the second batch is stored again, as after a restart before its commit
    write_epoch(quotes.latest_per_key(quotes.clean_close(second)), table, 1)
    again = spark_rows(quotes_upsert.close_table(spark, table), list(quotes.CLOSE_COLUMNS))
    assert once == again
    want = spark_rows(quotes.quotes_upsert(raw), list(quotes.CLOSE_COLUMNS))
    assert close_rows(once, want)[0]


def test_a_late_run_rewrites_its_successor_only(spark, tmp_path):
    """Made-up runs of one market: the late one flips the gate between two equal ones."""
    feed, out, ckpt = (str(tmp_path / n) for n in ("feed", "table", "ckpt"))

    def land(name, *runs):
        rows = [(i, "m", dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc), "2024-01", gate, 0.0, 0.0, None) for i, day, gate in runs]
        spark.createDataFrame(rows, REGIME_SNAPSHOTS).coalesce(1).write.parquet(f"{feed}/{name}")
        regime_watch.start(spark, feed + "/*", out, ckpt, file_glob="*.parquet").awaitTermination()
        return {r.snapshot_id: r.tag for r in regime_watch.change_table(spark, out).collect()}

    assert land("a", *[(i, i, "ON") for i in range(1, 21)]) == {1: "ON"}
    assert land("b", (99, 10, "OFF")) == {1: "ON", 99: "ON -> OFF", 11: "OFF -> ON"}
    assert spark.read.parquet(f"{out}/flags/epoch=1").count() == 2
