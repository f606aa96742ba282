"""A seal over a log history: digests by which later changes to stored rows are found, without a copy of the rows.

The seal is a tree of digests. Its leaves hold each row's key, day and digest; above them, rows are added up in parts of a
day. A check first compares the parts, which takes one pass over the history and shuffles a row per part and task. Only for
parts that differ are leaves and stored rows compared by key.

Whoever can write to the seal can forge it, so it belongs where writers of the history have no access.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake import schemas

PARTS_A_DAY = 4096
ROWS, PARTS = "rows", "parts"
_PART = ["log_date", "part"]
_LANES = [f"digest_{i}" for i in range(4)]


def sealed_rows(log: DataFrame) -> DataFrame:
    """Each row's key, day, part of the day and SHA-256 digest, as four numbers of 60 bits.

    The digest covers all columns as text, in which null and '' differ and times keep their microseconds.
    """
    content = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in sorted(log.columns)]), {"ignoreNullFields": "false"})
    digest = F.sha2(content, 256)
    lanes = [F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)").alias(lane) for i, lane in enumerate(_LANES)]
    part = F.pmod(F.xxhash64(*schemas.KEY), F.lit(PARTS_A_DAY)).cast("int")
    return log.select(*schemas.KEY, F.to_date("log_time_ist").alias("log_date"), part.alias("part"), *lanes)


def _summed(rows: DataFrame, *keys: str, **more) -> DataFrame:
    """Rows with their digests added up, which depends neither on their order nor on where they are stored."""
    sums = [F.sum(lane).alias(lane) for lane in _LANES]
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), *sums, *[c.alias(name) for name, c in more.items()])


def write_seal(log: DataFrame, location: str) -> None:
    """Seal the history as it is now in a new folder ``location``, on any file system that Spark writes to."""
    sealed_rows(log).write.partitionBy("log_date").parquet(f"{location}/{ROWS}")
    _summed(log.sparkSession.read.parquet(f"{location}/{ROWS}"), *_PART).write.parquet(f"{location}/{PARTS}")


def _differs(left: str, right: str):
    same = F.lit(True)
    for c in ("n", *_LANES):
        same &= F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return ~same


def check_seal(spark: SparkSession, location: str, log: DataFrame) -> DataFrame:
    """The keys whose rows were ``changed``, ``removed`` or ``added`` since the seal was written; none if nothing was.

    ``log_date`` is the day of the row as it is now, or as sealed if it was removed. If several rows share a key, any change
    among them shows as one changed key.
    """

    def matched(sealed: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
        same_key = [F.col(f"sealed.{k}").eqNullSafe(F.col(f"stored.{k}")) for k in keys]
        return sealed.alias("sealed").join(stored.alias("stored"), same_key, "full").where(_differs("sealed", "stored"))

    sealed, stored = spark.read.parquet(f"{location}/{ROWS}"), sealed_rows(log)
    parts = matched(spark.read.parquet(f"{location}/{PARTS}"), _summed(stored, *_PART), _PART)
    parts = parts.select(*[F.coalesce(f"sealed.{c}", f"stored.{c}").alias(c) for c in _PART])
    keys = [_summed(rows.join(parts, _PART, "left_semi"), *schemas.KEY, log_date=F.min("log_date")) for rows in (sealed, stored)]
    change = F.when(F.col("stored.n").isNull(), "removed").when(F.col("sealed.n").isNull(), "added").otherwise("changed")
    return matched(*keys, schemas.KEY).select(
        *[F.coalesce(f"stored.{k}", f"sealed.{k}").alias(k) for k in schemas.KEY],
        change.alias("change"),
        F.coalesce("stored.log_date", "sealed.log_date").alias("log_date"),
    )
