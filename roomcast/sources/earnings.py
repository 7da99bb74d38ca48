"""Earnings calendar flattened into zone-less event timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STUDY_START = "2019-01-01 00:00:00"
LOCAL_WALL_CLOCK = r"^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2})(?:\.\d+)?\s*(?:[+-]\d{2}:?\d{2}|Z)?\s*$"


def event_calendar(events: DataFrame, start: str = STUDY_START, extra: Sequence[str] = ()) -> DataFrame:
    """Events with the local wall-clock time kept and the offset dropped.

    No zone conversion happens: ``2024-02-13 07:00:00-05:00`` becomes
    ``2024-02-13 07:00:00``.  Unparsable times and events before ``start``
    are dropped; repeated events under different ids are kept.
    Columns: event_id, ticker, event_ts (timestamp_ntz), extra...
    """
    text = F.regexp_replace(F.regexp_extract("event_time", LOCAL_WALL_CLOCK, 1), "T", " ")
    ts = F.when(text != "", text).try_cast("timestamp_ntz")
    return (events.select("event_id", "ticker", ts.alias("event_ts"), *extra)
            .where(F.col("event_ts").isNotNull()
                   & (F.col("event_ts") >= F.lit(start).cast("timestamp_ntz"))))


# DuckDB statement over ``earnings_events``: wall-clock time, offset dropped.
EVENT_TIMESTAMPS_SQL = r"""
SELECT event_id, ticker,
       try_strptime(regexp_extract(event_time, '^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1),
                    '%Y-%m-%d %H:%M:%S') AS event_ts
FROM earnings_events
WHERE try_strptime(regexp_extract(event_time, '^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1),
                   '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2019-01-01 00:00:00'
"""
