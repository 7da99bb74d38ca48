"""Cleaned study inputs built from landed tables, with cuts and stress windows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.session import new_run_dir
from roomcast.sources import checkpoint_pages, earnings, labor, quotes, search
from roomcast.sources.sinks import run_path, write_table
from roomcast.sources.tables import SCHEMAS, landed_files, read_landed, table_path

# Cleaned tables already written in this process, by landed folder state.
_TABLES: dict[tuple, DataFrame] = {}

# Order of each cleaned table within its files.  By date, row-group statistics let date cuts
# skip rows.  Closes stay in the order of their merge, so a file holds whole months of a ticker.
FILE_ORDER = {"driver": ["date"], "labor": ["month"], "search": ["week"], "closes": ["ticker", "trade_date"],
              "calendar": ["event_ts"]}

# Landed tables that each cleaned table is made from.
SOURCES = {"driver": ["checkpoint_pages"], "labor": ["labor_payloads", "labor_series"], "search": ["search_interest"],
           "closes": ["quotes"], "calendar": ["earnings_events"]}

CLEANERS = {
    "driver": lambda read: checkpoint_pages.driver_daily(read("checkpoint_pages")),
    "labor": lambda read: labor.labor_monthly(read("labor_payloads"), read("labor_series")),
    "search": lambda read: search.search_weekly(read("search_interest")),
    "closes": lambda read: quotes.quotes_upsert(read("quotes")),
    "calendar": lambda read: earnings.event_calendar(read("earnings_events")),
}


def ingested(spark: SparkSession, landed_dir: str, name: str) -> DataFrame:
    """A cleaned table, written once per state of the landed folder and read back.

    Ingestion (page parsing, payload flattening, pull selection, close
    merging, calendar flattening) runs once per landed state instead of once
    per analysis, and every analysis starts from compact Parquet tables with
    pushdown and pruning.  The names, sizes and modification times of the landed
    files that the table is made from are part of the key, so new landings are
    picked up on any storage, and leave the other tables as they are.
    """
    key = (spark.sparkContext.applicationId, landed_dir, _landed_state(spark, landed_dir, SOURCES[name]), name)
    if key not in _TABLES:
        def read(table):
            return read_landed(spark, landed_dir, table)
        run = new_run_dir(spark, name)
        cleaned = CLEANERS[name](read).sortWithinPartitions(*FILE_ORDER[name])
        _TABLES[key] = write_table(cleaned, run_path(run, name))
    return _TABLES[key]


class Later:
    """A table that is made when it is first asked for."""

    def __init__(self, make: Callable[[], DataFrame]):
        self.make, self.made = make, None

    def get(self) -> DataFrame:
        if self.made is None:
            self.made = self.make()
        return self.made


@dataclass(frozen=True, eq=False)
class StudyInputs:
    """The cleaned, long-format inputs of one study.

    driver: keys..., date, value            (daily traveller counts)
    labor: keys..., measure, month, value   (monthly labor series)
    search: keys..., ticker, week, interest (weekly search interest)
    closes: keys..., ticker, trade_date, close (daily closes, latest load)
    calendar: event_id, ticker, event_ts    (earnings events)
    securities: the company dimension (not cut).
    month_end: month-end closes, when derived once for several windows.
    ``keys`` are the group columns; a stress run adds ``start``.
    """

    securities: DataFrame
    driver: DataFrame
    labor: DataFrame
    search: DataFrame
    closes: DataFrame
    calendar: DataFrame
    keys: tuple[str, ...] = ("market",)
    starts: tuple[str, ...] = ()
    month_end: DataFrame | None = None

    def __getattribute__(self, name):
        value = object.__getattribute__(self, name)
        return value.get() if isinstance(value, Later) else value

    def _with(self, **changes) -> StudyInputs:
        """A copy with other values for some fields; the rest isn't made yet if it wasn't."""
        return StudyInputs(**{f.name: object.__getattribute__(self, f.name) for f in fields(self)} | changes)

    @classmethod
    def stored(cls, spark: SparkSession, landed_dir: str) -> StudyInputs:
        """Cleaned inputs from the tables of ``ingested``, each written when it is first read.

        While no landed table changes, the same object is returned, so studies can be shared.
        """
        key = (spark.sparkContext.applicationId, landed_dir, _landed_state(spark, landed_dir, SCHEMAS))
        if key not in _INPUTS:
            _INPUTS[key] = cls(securities=read_landed(spark, landed_dir, "securities"), **{
                name: Later(partial(ingested, spark, landed_dir, name)) for name in CLEANERS})
        return _INPUTS[key]

    @property
    def entity_keys(self) -> list[str]:
        """Keys of company-level rows: the group keys other than market, plus ticker."""
        return [k for k in self.keys if k != "market"] + ["ticker"]

    def cut(self, start: str, labor: bool = True) -> StudyInputs:
        """Drop driver, search and close rows (and labor months) dated before ``start``."""
        s = F.lit(start).cast("date")
        cuts = {
            "driver": Later(lambda: self.driver.where(F.col("date") >= s)),
            "search": Later(lambda: self.search.where(F.col("week") >= s)),
            "closes": Later(lambda: self.closes.where(F.col("trade_date") >= s)),
        }
        if labor:
            cuts["labor"] = Later(lambda: self.labor.where(F.col("month") >= s))
        return self._with(**cuts)

    def without_search(self) -> StudyInputs:
        """The same constant interest for every traded company in place of search data."""
        from roomcast.operators.signals import constant_panel
        return self._with(search=Later(lambda: constant_panel(self.driver, self.securities, self.keys)))

    def windows(self, starts: Sequence[str]) -> StudyInputs:
        """Several independent cuts at once, told apart by a ``start`` key.

        Each small input is copied once per start (a union of filtered
        scans, not a cross join), so every later operator groups by
        (start, market) and the windows never mix.  The daily closes, the
        largest input, are not copied: when every start is a month start,
        month-end closes are computed once and only the monthly rows are
        copied per window.  Cutting daily closes at a month start changes no
        month-end close from that month on; it can only drop leading months
        without any close, whose forward return is undefined either way.
        """
        def stack(df, date_col):
            parts = [df.where(F.col(date_col) >= F.lit(s).cast("date"))
                     .withColumn("start", F.lit(s).cast("date")) for s in starts]
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out
        month_end = None
        if all(s[-2:] == "01" for s in starts):
            from roomcast.operators.resample import monthly_last
            month_end = Later(lambda: stack(monthly_last(self.closes, ["ticker"]), "month"))
        return self._with(
            driver=Later(lambda: stack(self.driver, "date")),
            search=Later(lambda: stack(self.search, "week")),
            closes=Later(lambda: stack(self.closes, "trade_date")),
            labor=Later(lambda: stack(self.labor, "month")),
            keys=("start",) + tuple(self.keys),
            starts=tuple(starts),
            month_end=month_end,
        )

    def traded_markets(self) -> DataFrame:
        """Key rows of every market with traded companies (per window if any)."""
        return self._per_window(self.securities.where(F.col("traded")).select("market").distinct())

    def all_markets(self) -> DataFrame:
        """Key rows of every market with listed companies (per window if any)."""
        return self._per_window(self.securities.select("market").distinct())

    def _per_window(self, markets: DataFrame) -> DataFrame:
        if not self.starts:
            return markets
        parts = [markets.withColumn("start", F.lit(s).cast("date")) for s in self.starts]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*self.keys)


def _landed_state(spark: SparkSession, landed_dir: str, names: Iterable[str]) -> tuple:
    """All files of the named landed tables, with sizes and modification times."""
    return tuple((name, tuple(landed_files(spark, table_path(landed_dir, name)))) for name in names)


_INPUTS: dict[tuple, StudyInputs] = {}
