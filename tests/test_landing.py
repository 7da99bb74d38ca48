"""Landed tables as files or folders, ingestion of only what is read, and odd raw rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import types as T

from roomcast.plans import inputs, jobs
from roomcast.sources import checkpoint_pages, quotes, sinks
from roomcast.sources.tables import CHECKPOINT_PAGES, QUOTES, SCHEMAS


@pytest.fixture()
def landed(spark, data_root, tmp_path):
    """A copy of the smallest tables, each a folder of several part files."""
    for name in SCHEMAS:
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).repartition(3).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_streams_read_folders(spark, landed):
    assert rows(jobs.quotes_stream_upsert(spark, landed)) == rows(jobs.quotes_upsert(spark, landed))
    assert rows(jobs.driver_incremental(spark, landed)) == rows(jobs.driver_daily(spark, landed))
    assert jobs.regime_stream(spark, landed).count() > 0
    with pytest.raises(FileNotFoundError):
        jobs.quotes_stream_upsert(spark, landed + "/nothing")


def test_stream_goes_on_in_its_run_folder(spark, landed, tmp_path):
    run = str(tmp_path / "run")
    before = rows(jobs.quotes_stream_upsert(spark, landed, run))
    late = spark.createDataFrame([("ZZZZZ", "us", dt.date(2026, 1, 5), 1.5, 7, dt.datetime(2026, 1, 5, 22))], QUOTES)
    late.write.mode("append").parquet(f"{landed}/quotes.parquet")
    after = rows(jobs.quotes_stream_upsert(spark, landed, run))
    assert len(after) == len(before) + 1 and set(before) < set(after)


def test_new_files_show_up_by_uri_and_leave_other_tables(spark, landed):
    uri = f"file://{landed}"
    driver, closes = (inputs.ingested(spark, uri, name) for name in ("driver", "closes"))
    n = closes.count()
    spark.createDataFrame([("ZZZZZ", "us", dt.date(2026, 1, 5), 1.5, 7, dt.datetime(2026, 1, 5, 22))], QUOTES).coalesce(1).write.parquet(f"{landed}/new")
    part = next(f for f in os.listdir(f"{landed}/new") if f.startswith("part"))
    shutil.copy(f"{landed}/new/{part}", f"{landed}/quotes.parquet/{part}")
    assert inputs.ingested(spark, uri, "closes").count() == n + 1
    assert inputs.ingested(spark, uri, "driver") is driver


@pytest.mark.parametrize("job, needed", [(jobs.upcoming_events, {"calendar"}), (jobs.demand_gate, {"driver"})])
def test_only_tables_that_are_read_are_ingested(spark, landed, monkeypatch, job, needed):
    written, plain = set(), inputs.ingested
    monkeypatch.setattr(inputs, "ingested", lambda s, d, name: written.add(name) or plain(s, d, name))
    job(spark, landed).collect()
    assert written == needed


def test_all_bodies_of_the_first_table_count(spark):
    html = ("<table><tbody><tr><td>1/2/2024</td><td>5</td></tr></tbody><tbody><tr><td>1/1/2024</td><td>4</td></tr></tbody></table>"
            "<table><tbody><tr><td>1/3/2024</td><td>9</td></tr></tbody></table>")
    page = spark.createDataFrame([(1, "us", 2024, "u", dt.datetime(2024, 1, 3), html)], CHECKPOINT_PAGES)
    assert [r.count_text for r in checkpoint_pages.body_rows(page).orderBy("position").collect()] == ["5", "4"]


def test_restatement_may_change_the_market(spark):
    day = dt.date(2024, 1, 2)
    data = [("AAAAA", "us", day, 1.0, 1, dt.datetime(2024, 1, 2, 22)), ("AAAAA", "uk", day, 2.0, 1, dt.datetime(2024, 1, 9, 22))]
    merged = quotes.quotes_upsert(spark.createDataFrame(data, QUOTES)).collect()
    assert [(r.market, r.close) for r in merged] == [("uk", 2.0)]


def test_text_round_trip_keeps_spaces_quotes_and_line_breaks(spark, tmp_path):
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("note", T.StringType())])
    data = [(dt.date(2024, 1, i + 1), note) for i, note in enumerate([" a ", "two\nlines", 'say "so", then \\ ', "plain"])]
    back = sinks.roundtrip_delimited(spark.createDataFrame(data, schema), str(tmp_path / "text"), "day")
    assert sorted(map(tuple, back.collect())) == data
