"""How many runs of each function are under way at once, to size clusters and quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordlake.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_day
from wordlake.operators import events as E
from wordlake.operators.joins import broadcast_if_small
from wordlake.sources.tables import read_table


def peak_runs(runs: DataFrame) -> DataFrame:
    """``function_name, day, runs, peak, peak_at`` of runs with ``function_name, start, seconds``.

    Starts and ends are first added up per moment. A running sum within each
    hour, on top of what the hours before left under way, then gives the runs at
    any moment, so a busy function spreads over as many tasks as it has hours.
    """
    start = F.unix_micros("start")
    moment = lambda at, started, ended: F.struct(
        at.alias("at"), F.lit(started).alias("started"), F.lit(ended).alias("ended")
    )
    both = F.array(moment(start, 1, 0), moment(start + F.col("seconds") * F.lit(MICROS_PER_SECOND), 0, 1))
    moments = runs.select("function_name", F.explode(both).alias("m")).groupBy("function_name", "m.at").agg(
        F.sum("m.started").alias("started"), F.sum("m.ended").alias("ended")
    )
    moments = moments.withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))
    change = F.sum(F.col("started") - F.col("ended"))

    hours = moments.groupBy("function_name", "hour").agg(change.alias("change"))
    earlier = Window.partitionBy("function_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        "function_name", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")
    )
    so_far = Window.partitionBy("function_name", "hour").orderBy("at")
    counted = moments.withColumn("within", F.sum(F.col("started") - F.col("ended")).over(so_far))
    starts = counted.where(F.col("started") > 0).join(carried, ["function_name", "hour"]).select(
        "function_name", "started", F.timestamp_micros("at").alias("at"), (F.col("carried") + F.col("within")).alias("under_way"),
        (-F.col("at")).alias("earliest"),
    )
    return starts.groupBy("function_name", utc_day(F.col("at")).alias("day")).agg(
        F.sum("started").alias("runs"),
        F.max("under_way").alias("peak"),
        F.max_by("at", F.struct("under_way", "earliest")).alias("peak_at"),
    )


def peak_function_runs(spark: SparkSession, tables: str) -> DataFrame:
    """The most runs of each function under way at once per UTC day, if each takes its full timeout.

    Every delivery of an event that fires a function's trigger starts a run, so
    redeliveries count and rows stored twice do not.
    """
    triggers = read_table(spark, tables, "triggers")
    deliveries = E.decode(E.distinct_deliveries(read_table(spark, tables, "notifications")))
    routed = E.route(deliveries, triggers).select("function_name", F.col("delivered_at").alias("start"))
    timeouts = triggers.select("function_name", F.col("timeout_s").cast("bigint").alias("seconds"))
    return peak_runs(routed.join(broadcast_if_small(timeouts), "function_name"))
