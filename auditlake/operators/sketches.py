"""Daily sketches of the histories, which answer questions about any range of days without reading those days again.

For each day and user there is a HyperLogLog sketch of the objects touched and a KLL sketch of the session ages. Both can be
merged, so the distinct objects of a month come from its daily sketches, although daily counts do not add up.

An update sketches only days whose number of rows has changed. It may run after each load, and also finds
what an interrupted load or update left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.sources.listing import path_exists

# Standard errors are about 1.6 % of the number of objects, and 1 % of the rank for ages.
OBJECT_BITS = 12
AGE_ITEMS = 200
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SIZES = ["log_rows", "audit_rows"]
SKETCHES = (
    "log_date date, log_rows long, audit_rows long, user_name string, lines long, timed_lines long, "
    "objects binary, ages binary, version long"
)


def _day_sizes(log: DataFrame, audit: DataFrame) -> DataFrame:
    """The number of rows of each day. In a history partitioned by ``log_date``, Spark reads no columns for that."""
    sizes = [h.where("log_date is not null").groupBy("log_date").agg(F.count("*").alias(name)) for h, name in zip((log, audit), _SIZES)]
    return sizes[0].join(sizes[1], "log_date", "full").na.fill(0, _SIZES)


def _newest(spark: SparkSession, location: str) -> DataFrame:
    """The sketches of each day from its last update."""
    if not path_exists(spark, location):
        return spark.createDataFrame([], SKETCHES)
    kept = spark.read.schema(SKETCHES).parquet(location)
    return kept.join(kept.groupBy("log_date").agg(F.max("version").alias("version")), ["log_date", "version"])


def sketch_days(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Per day and user: log lines, those with a session age, and the sketches of objects and ages."""
    events = log.select("log_date", *schemas.KEY, "user_name", "duration_ms").join(
        audit.select("log_date", *schemas.KEY, "object_name"), ["log_date", *schemas.KEY], "left"
    )
    return events.groupBy("log_date", "user_name").agg(
        F.count("*").alias("lines"),
        F.count("duration_ms").alias("timed_lines"),
        F.hll_sketch_agg("object_name", OBJECT_BITS).alias("objects"),
        F.kll_sketch_agg_bigint("duration_ms", AGE_ITEMS).alias("ages"),
    )


def update_sketches(log: DataFrame, audit: DataFrame, location: str) -> list[dt.date]:
    """Sketch the days that are new or changed since the last update, and return them.

    Both histories need ``log_date``, the day of the log line, as a history store keeps it. Sketches go to the folder
    ``location``, on any file system that Spark writes to. Days that left the history keep a row without sketches. Only one
    update may run at a time.
    """
    spark = log.sparkSession
    newest = _newest(spark, location)
    known = newest.select("log_date", *[F.col(c).alias(f"known_{c}") for c in _SIZES]).distinct()
    sizes = _day_sizes(log, audit).join(known, "log_date", "full").na.fill(0)
    changed = sizes.where(" or ".join(f"{c} != known_{c}" for c in _SIZES)).select("log_date", *_SIZES).collect()
    if not changed:
        return []
    version = (newest.agg(F.max("version")).first()[0] or 0) + 1
    days = sorted(row.log_date for row in changed)
    listed = F.col("log_date").isin(days)  # as values, so that other days' folders are not read
    sketches = spark.createDataFrame(changed, f"log_date date, {', '.join(f'{c} long' for c in _SIZES)}").join(
        sketch_days(log.where(listed), audit.where(listed)), "log_date", "left"
    )
    sketches.withColumn("version", F.lit(version)).select(*newest.columns).write.mode("append").parquet(location)
    return days


def _quantile(rank: float) -> Column:
    return F.when(F.col("timed_lines") > 0, F.kll_sketch_get_quantile_bigint("ages", F.lit(rank)))


def activity_between(spark: SparkSession, location: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Per user: days with log lines, lines, about how many objects were touched, and quantiles of session age.

    The range includes both days and is open where one is missing. Only sketches are read. Users without a
    session age get null quantiles; lines without a user are a row of their own.
    """
    days = _newest(spark, location).where("lines > 0")
    if first is not None:
        days = days.where(F.col("log_date") >= F.lit(first))
    if last is not None:
        days = days.where(F.col("log_date") <= F.lit(last))
    merged = days.groupBy("user_name").agg(
        F.count("*").alias("days"),
        F.sum("lines").alias("lines"),
        F.sum("timed_lines").alias("timed_lines"),
        F.hll_union_agg("objects").alias("objects"),
        F.kll_merge_agg_bigint("ages").alias("ages"),
    )
    objects = F.hll_sketch_estimate("objects").alias("objects")
    return merged.select("user_name", "days", "lines", objects, *[_quantile(rank).alias(name) for name, rank in QUANTILES.items()])
