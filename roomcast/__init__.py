"""Keyed time-series analytics for lodging-demand studies on Apache Spark.

Landed raw inputs (checkpoint traveller pages, labor-statistics payloads,
search-interest pulls, vendor closes, earnings calendars and regime-watcher
runs) are cleaned into long keyed tables, then turned into growth signals,
lead-lag nowcasts, gated top-k selections, significance tests, risk
statistics, event studies and regime-change records.  Every operator takes
and returns DataFrames keyed by market (plus any extra key such as a stress
window start), so one job covers any number of markets and companies.
"""

__version__ = "0.1.0"
