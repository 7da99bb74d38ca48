"""Regime state per market and change detection over recorded watcher runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.stats import round_exact

MARKET = ("market",)


def regime_state(gate: DataFrame, flags: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Latest gate month per market with rounded figures and sorted alerts.

    Columns: keys..., as_of ('YYYY-MM'), gate ('ON'/'OFF'), yoy (1 dp),
    accel (2 dp), alerts (sorted, empty when none).
    """
    keys = list(keys)
    latest = gate.groupBy(*keys).agg(F.max("month").alias("month"))
    now = gate.join(latest, keys + ["month"])
    alerts = (flags.where(F.col("alert") == "YES").groupBy(*keys)
              .agg(F.sort_array(F.collect_list("signal")).alias("_a")))
    return (now.join(alerts, keys, "left")
            .select(*keys, F.date_format("month", "yyyy-MM").alias("as_of"),
                    F.when(F.col("gate") == 1, "ON").otherwise("OFF").alias("gate"),
                    round_exact(F.col("yoy"), 1).alias("yoy"),
                    round_exact(F.col("accel"), 2).alias("accel"),
                    F.coalesce("_a", F.array().cast("array<string>")).alias("alerts")))


def normalised_alerts(col: Column) -> Column:
    """NULL becomes empty; entries sorted ascending."""
    return F.array_sort(F.coalesce(col, F.array().cast("array<string>")))


def regime_changes(snapshots: DataFrame) -> DataFrame:
    """Flag each distinct run that is first, flips the gate or changes alerts.

    Runs are ordered by snapshot time then id, so storage order and late
    arrival play no part.  Numbers and ``as_of`` are ignored.
    Columns: market, snapshot_id, snapshot_ts, gate, alerts, changed, tag.
    """
    runs = (snapshots.dropDuplicates(["snapshot_id"])
            .select("market", "snapshot_id", "snapshot_ts", "gate",
                    normalised_alerts(F.col("alerts")).alias("alerts")))
    w = Window.partitionBy("market").orderBy("snapshot_ts", "snapshot_id")
    prev_gate = F.lag("gate").over(w)
    prev_alerts = F.lag("alerts").over(w)
    first = F.row_number().over(w) == 1
    flipped = ~first & ~prev_gate.eqNullSafe(F.col("gate"))
    changed = first | flipped | ~prev_alerts.eqNullSafe(F.col("alerts"))
    return runs.select("market", "snapshot_id", "snapshot_ts", "gate", "alerts",
                       changed.alias("changed"),
                       F.when(flipped, F.concat(prev_gate, F.lit(" -> "), F.col("gate")))
                       .otherwise(F.col("gate")).alias("tag"))


# DuckDB statement over ``regime_snapshots``: change flags per distinct run.
RUN_CHANGES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (snapshot_id) market, snapshot_id, snapshot_ts, gate,
         list_sort(coalesce(alerts, []::VARCHAR[])) AS alerts
  FROM regime_snapshots),
w AS (
  SELECT *, lag(gate) OVER o AS pg, lag(alerts) OVER o AS pa, row_number() OVER o AS rn
  FROM r WINDOW o AS (PARTITION BY market ORDER BY snapshot_ts, snapshot_id))
SELECT market, snapshot_id, snapshot_ts, gate, alerts,
       (rn = 1 OR gate <> pg OR alerts <> pa) AS changed,
       CASE WHEN rn > 1 AND gate <> pg THEN pg || ' -> ' || gate ELSE gate END AS tag
FROM w
"""



def _gate_sql():
    from roomcast.operators.signals import DEMAND_GATE_SQL
    return DEMAND_GATE_SQL


def _flags_sql():
    from roomcast.operators.anomalies import ANOMALY_FLAGS_SQL
    return ANOMALY_FLAGS_SQL


# Current regime per market from the gate and the alerting signals.
REGIME_STATE_SQL = f"""
WITH g AS ({_gate_sql()}),
l AS (SELECT market, max(month) AS month FROM g GROUP BY market),
a AS (SELECT market, list_sort(list(signal)) AS alerts FROM ({_flags_sql()}) f
      WHERE alert = 'YES' GROUP BY market)
SELECT g.market, strftime(g.month, '%Y-%m') AS as_of,
       CASE WHEN g.gate = 1 THEN 'ON' ELSE 'OFF' END AS gate,
       CAST(printf('%.1f', g.yoy) AS DOUBLE) AS yoy, CAST(printf('%.2f', g.accel) AS DOUBLE) AS accel,
       coalesce(a.alerts, []::VARCHAR[]) AS alerts
FROM g JOIN l USING (market, month) LEFT JOIN a USING (market)
"""


# The change records a watcher stream must end with: changed runs only.
CHANGED_RUNS_SQL = f"""
SELECT market, snapshot_id, snapshot_ts, gate, alerts, tag FROM ({RUN_CHANGES_SQL}) c WHERE changed
"""
