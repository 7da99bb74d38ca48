"""Monthly labor series flattened from landed labor-statistics JSON responses.

A response body holds a status, messages and, when it succeeded, a list of
series with observations newest first.  Requests are merged per market so
the latest successful request wins each (measure, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STUDY_START = "2019-01-01"
SUCCEEDED = "REQUEST_SUCCEEDED"
MONTHLY_PERIOD = r"^M(0[1-9]|1[0-2])$"

OBSERVATION = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("periodName", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("latest", T.StringType()),
    T.StructField("footnotes", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
])

BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("responseTime", T.LongType()),
    T.StructField("message", T.ArrayType(T.StringType())),
    T.StructField("Results", T.StructType([
        T.StructField("series", T.ArrayType(T.StructType([
            T.StructField("seriesID", T.StringType()),
            T.StructField("data", T.ArrayType(OBSERVATION)),
        ]))),
    ])),
])


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Payload rows with the body parsed under the declared schema."""
    return payloads.select("payload_id", "market", "requested_at",
                           F.from_json("body", BODY).alias("b"))


def observations(payloads: DataFrame) -> DataFrame:
    """Every observation of every successful payload, with list positions.

    Columns: payload_id, market, requested_at, series_pos, series_id,
    obs_pos, year, period, value_text.
    """
    ok = parse_bodies(payloads).where(F.col("b.status") == SUCCEEDED)
    series = ok.select("payload_id", "market", "requested_at",
                       F.posexplode("b.Results.series").alias("series_pos", "s"))
    return series.select(
        "payload_id", "market", "requested_at", "series_pos",
        F.col("s.seriesID").alias("series_id"),
        F.posexplode("s.data").alias("obs_pos", "o")).select(
        "payload_id", "market", "requested_at", "series_pos", "series_id",
        "obs_pos", F.col("o.year").alias("year"), F.col("o.period").alias("period"),
        F.col("o.value").alias("value_text"))


def _value(value_text):
    return F.regexp_replace(value_text, ",", "").try_cast("double")


def dated_observations(payloads: DataFrame) -> DataFrame:
    """Monthly observations with ``month`` and ``value``, NULL where they do not parse."""
    return (observations(payloads).where(F.col("period").rlike(MONTHLY_PERIOD))
            .withColumn("month", F.make_date(F.col("year").try_cast("int"),
                                             F.substring("period", 2, 2).cast("int"),
                                             F.lit(1)))
            .withColumn("value", _value(F.col("value_text"))))


def monthly_entries(payloads: DataFrame, series: DataFrame) -> DataFrame:
    """Monthly observations mapped to measures, before merging requests."""
    return dated_observations(payloads).join(series.select("series_id", "measure"), "series_id")


def labor_monthly(payloads: DataFrame, series: DataFrame,
                  start: str = STUDY_START) -> DataFrame:
    """One value per (market, measure, month); the latest successful request wins.

    The winning listing is the one with the latest ``requested_at``, then the
    larger payload id, then the later position inside the body.  The arg-max
    is one aggregate keyed by (market, measure, month), partially applied
    map-side.  Columns: market, measure, month, value, payload_id.
    """
    entries = monthly_entries(payloads, series).where(
        F.col("month").isNotNull() & (F.col("month") >= F.lit(start).cast("date")))
    order = F.struct("requested_at", "payload_id", "series_pos", "obs_pos")
    win = (entries.groupBy("market", "measure", "month")
           .agg(F.max_by(F.struct("value", "payload_id"), order).alias("w")))
    return win.select("market", "measure", "month",
                      F.col("w.value").alias("value"),
                      F.col("w.payload_id").alias("payload_id"))


def labor_rejects(payloads: DataFrame) -> DataFrame:
    """Failed payloads with their messages, and monthly entries whose value does not parse."""
    parsed = parse_bodies(payloads)
    failed = parsed.where(F.coalesce(F.col("b.status"), F.lit("")) != SUCCEEDED).select(
        "payload_id", "market", F.lit("payload").alias("kind"),
        F.lit(None).cast("string").alias("series_id"),
        F.lit(None).cast("string").alias("year"),
        F.lit(None).cast("string").alias("period"),
        F.lit(None).cast("string").alias("value"),
        F.array_join(F.coalesce(F.col("b.message"), F.array().cast("array<string>")),
                     " | ").alias("reason"))
    bad_values = (observations(payloads)
                  .where(F.col("period").rlike(MONTHLY_PERIOD)
                         & _value(F.col("value_text")).isNull())
                  .select("payload_id", "market", F.lit("value").alias("kind"),
                          "series_id", "year", "period",
                          F.col("value_text").alias("value"),
                          F.lit("unparsable value").alias("reason")))
    return failed.unionByName(bad_values)


# DuckDB statement over ``labor_payloads`` and ``labor_series``: monthly
# values, latest successful request (then larger id, later listing) wins.
MONTHLY_VALUES_SQL = r"""
WITH p AS (
  SELECT payload_id, market, requested_at,
         json_extract_string(body, '$.status') AS status,
         json_extract(body, '$.Results.series') AS series
  FROM labor_payloads),
s AS (
  SELECT payload_id, market, requested_at,
         unnest(range(len(CAST(series AS JSON[])))) AS series_pos,
         unnest(CAST(series AS JSON[])) AS s
  FROM p WHERE status = 'REQUEST_SUCCEEDED' AND series IS NOT NULL),
o AS (
  SELECT payload_id, market, requested_at, series_pos,
         json_extract_string(s, '$.seriesID') AS series_id,
         unnest(range(len(CAST(json_extract(s, '$.data') AS JSON[])))) AS obs_pos,
         unnest(CAST(json_extract(s, '$.data') AS JSON[])) AS o
  FROM s),
v AS (
  SELECT o.*, json_extract_string(o.o, '$.year') AS year,
         json_extract_string(o.o, '$.period') AS period,
         TRY_CAST(replace(json_extract_string(o.o, '$.value'), ',', '') AS DOUBLE) AS value
  FROM o)
SELECT v.market, ls.measure,
       make_date(CAST(year AS INTEGER), CAST(substr(period, 2, 2) AS INTEGER), 1) AS month,
       arg_max(struct_pack(v := value, p := payload_id),
               (requested_at, payload_id, series_pos, obs_pos)).v AS value,
       arg_max(payload_id, (requested_at, payload_id, series_pos, obs_pos)) AS payload_id
FROM v JOIN labor_series ls USING (series_id)
WHERE regexp_matches(period, '^M(0[1-9]|1[0-2])$')
  AND make_date(CAST(year AS INTEGER), CAST(substr(period, 2, 2) AS INTEGER), 1) >= DATE '2019-01-01'
GROUP BY 1, 2, 3
"""


# DuckDB statement of the quarantine: failed payloads with their messages,
# and monthly entries of successful payloads whose value does not parse.
REJECTED_ENTRIES_SQL = r"""
WITH p AS (
  SELECT payload_id, market, json_extract_string(body, '$.status') AS status,
         json_extract(body, '$.message') AS message,
         json_extract(body, '$.Results.series') AS series
  FROM labor_payloads),
s AS (
  SELECT payload_id, market, unnest(CAST(series AS JSON[])) AS s
  FROM p WHERE status = 'REQUEST_SUCCEEDED' AND series IS NOT NULL),
o AS (
  SELECT payload_id, market, json_extract_string(s, '$.seriesID') AS series_id,
         unnest(CAST(json_extract(s, '$.data') AS JSON[])) AS o
  FROM s)
SELECT payload_id, market, 'payload' AS kind, CAST(NULL AS VARCHAR) AS series_id,
       CAST(NULL AS VARCHAR) AS year, CAST(NULL AS VARCHAR) AS period,
       CAST(NULL AS VARCHAR) AS value,
       coalesce(array_to_string(CAST(message AS VARCHAR[]), ' | '), '') AS reason
FROM p WHERE status IS DISTINCT FROM 'REQUEST_SUCCEEDED'
UNION ALL
SELECT payload_id, market, 'value', series_id, json_extract_string(o, '$.year'),
       json_extract_string(o, '$.period'), json_extract_string(o, '$.value'), 'unparsable value'
FROM o
WHERE regexp_matches(json_extract_string(o, '$.period'), '^M(0[1-9]|1[0-2])$')
  AND TRY_CAST(replace(json_extract_string(o, '$.value'), ',', '') AS DOUBLE) IS NULL
"""
