"""How many sessions were open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import columns as C
from auditlake.operators.privileges import server_of


def concurrent_sessions(records: DataFrame) -> DataFrame:
    """The most sessions that each server had open at one moment of each day, and the first such moment.

    A session is open from its start to its last record, both included. Days before a server's first record are left out,
    as sessions that ended before it are unknown. Openings and closings are added up per moment
    before they are put in order, so a sort only sees the different moments of one server and day.
    """
    session_id, start, seen = F.col("session_id"), C.parse_ist("session_start_time_ist"), C.parse_ist("log_time_ist")
    timed = records.select(server_of().alias("server"), "session_id", start.alias("start"), seen.alias("seen"))
    timed = timed.where(session_id.isNotNull() & F.col("start").isNotNull() & F.col("seen").isNotNull())
    sessions = timed.groupBy("server", "session_id").agg(F.min("start").alias("opened"), F.max("seen").alias("closed"), F.min("seen").alias("seen"))
    known = sessions.groupBy("server").agg(F.to_date(F.min("seen")).alias("known"))
    open_days = sessions.where("opened <= closed").join(known, "server").withColumn("first", F.greatest(F.to_date("opened"), "known"))
    open_days = open_days.withColumn("day", F.explode(F.sequence("first", F.to_date("closed"))))
    from_midnight = F.greatest("opened", F.col("day").cast("timestamp_ntz"))
    ends_later = F.to_date("closed") > F.col("day")
    changes = F.array(
        F.struct(from_midnight.alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
        F.struct(F.when(~ends_later, F.col("closed")).alias("at"), F.lit(0).alias("opens"), F.lit(1).alias("closes")),
    )
    moments = open_days.select("server", "day", F.inline(changes)).where("at is not null")
    moments = moments.groupBy("server", "day", "at").agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
    until = Window.partitionBy("server", "day").orderBy("at")
    still_open = F.sum(F.col("opens") - F.col("closes")).over(until) + F.col("closes")
    peak = F.min(F.struct((-F.col("open")).alias("fewest"), "at")).alias("peak")
    peaks = moments.withColumn("open", still_open).groupBy("server", "day").agg(peak)
    return peaks.select("server", "day", (-F.col("peak.fewest")).alias("peak_sessions"), F.col("peak.at").alias("peak_at"))

