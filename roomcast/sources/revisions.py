"""What a new landing of a page or payload added, removed or revised against the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.sources import checkpoint_pages, labor


def _in_order(landings: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``landing_id, first, later``: whether a landing is its group's first, and the one after it."""
    w = Window.partitionBy(*group).orderBy(*order)
    return landings.select(F.col(order[-1]).alias("landing_id"), F.lag(order[-1]).over(w).isNull().alias("first"),
                           F.lead(order[-1]).over(w).alias("later"))


def revisions(figures: DataFrame, landings: DataFrame) -> DataFrame:
    """One row per figure that differs between a landing and the one before it.

    ``figures`` has ``market, landing_id, series, date, value``, each figure once per landing;
    ``landings`` says what follows what (see :func:`_in_order`).  A figure counts as new in its own
    landing and as old in the next, so both sides meet in one aggregate instead of a full outer join.
    """
    placed = figures.join(landings, "landing_id")
    new = placed.where("NOT first").select("market", "landing_id", "series", "date", F.lit(True).alias("is_new"), "value")
    old = placed.where("later IS NOT NULL").select("market", F.col("later").alias("landing_id"), "series", "date",
                                                   F.lit(False).alias("is_new"), "value")
    is_new = F.col("is_new")
    both = new.unionByName(old).groupBy("market", "landing_id", "series", "date").agg(
        F.bool_or(~is_new).alias("was_listed"), F.bool_or(is_new).alias("is_listed"),
        F.max(F.when(~is_new, F.col("value"))).alias("old_value"), F.max(F.when(is_new, F.col("value"))).alias("new_value"))
    change = (F.when(~F.col("was_listed"), "added").when(~F.col("is_listed"), "removed")
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "revised"))
    return both.withColumn("change", change).where("change IS NOT NULL").drop("was_listed", "is_listed")


def page_revisions(pages: DataFrame) -> DataFrame:
    """Revisions of daily traveller counts between pages of the same market and year.

    A date's first row in a page counts; a count that doesn't parse is NULL.
    """
    rows = checkpoint_pages.parsed_rows(pages).where(F.col("date").isNotNull())
    figures = (rows.groupBy("market", F.col("page_id").alias("landing_id"), "date")
               .agg(F.min_by("value", "position").alias("value")).withColumn("series", F.lit("driver")))
    return revisions(figures, _in_order(pages, ["market", "page_year"], ["fetched_at", "page_id"]))


def payload_revisions(payloads: DataFrame) -> DataFrame:
    """Revisions of monthly labor figures between successful payloads of the same market.

    A month's last listing in a payload counts; a value that doesn't parse is NULL.
    """
    succeeded = labor.parse_bodies(payloads).where(F.col("b.status") == labor.SUCCEEDED)
    figures = (labor.dated_observations(payloads).where("month IS NOT NULL AND series_id IS NOT NULL")
               .groupBy("market", F.col("payload_id").alias("landing_id"), F.col("series_id").alias("series"), F.col("month").alias("date"))
               .agg(F.max_by("value", F.struct("series_pos", "obs_pos")).alias("value")))
    return revisions(figures, _in_order(succeeded, ["market"], ["requested_at", "payload_id"]))


def landing_revisions(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Revisions of both sources: ``source, market, landing_id, series, date, change, old_value, new_value``."""
    columns = ["market", "landing_id", "series", "date", "change", "old_value", "new_value"]
    return (page_revisions(pages).select(F.lit("driver").alias("source"), *columns)
            .unionByName(payload_revisions(payloads).select(F.lit("labor").alias("source"), *columns)))
