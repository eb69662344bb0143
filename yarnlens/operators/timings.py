"""Stage run-time comparisons per market and run date.

All three timing tables are keyed by ``(run_date, market_code)``.  The joins
and aggregates below shuffle each input once on those keys and reuse that
partitioning, so the three-way comparison needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["run_date", "market_code"]


def station_totals(stations: DataFrame) -> DataFrame:
    """Summed station time and station row count per run date and market.

    Rows with a NULL time still count as stations; a NULL market code is its
    own group.
    """
    return stations.groupBy(*KEYS).agg(F.sum("time_taken").alias("station_time"),
                                       F.count(F.lit(1)).alias("stations"))


def stage_timings(extraction: DataFrame, market: DataFrame, stations: DataFrame) -> DataFrame:
    """Extraction time, market time and station totals side by side per run date and market.

    An inner equi-join: markets missing from any input drop out, NULL codes
    never match, and a code repeated within a day multiplies rows.  Ordered
    by market code as text.
    """
    e = extraction.select(*KEYS, F.col("time_taken").alias("extraction_time"))
    m = market.select(*KEYS, F.col("time_taken").alias("market_time"))
    s = station_totals(stations)
    joined = e.join(m, KEYS).join(s, KEYS)
    return (joined.select("run_date", "market_code", "extraction_time", "market_time",
                          "stations", "station_time")
            .orderBy(F.col("market_code").asc_nulls_first()))


def station_time_share(stations: DataFrame) -> DataFrame:
    """Each station's share of its market's station time on a run date."""
    rows = stations.where(F.col("market_code").isNotNull() & F.col("station").isNotNull()
                          & F.col("time_taken").isNotNull())
    per_station = rows.groupBy(*KEYS, "station").agg(
        F.sum("time_taken").alias("station_time"))
    market_total = F.sum("station_time").over(Window.partitionBy(*KEYS))
    return per_station.select(*KEYS, "station", "station_time",
                              F.when(market_total != 0, F.col("station_time") / market_total)
                              .alias("share"))


def station_coverage_gaps(extraction: DataFrame, market: DataFrame,
                          stations: DataFrame) -> DataFrame:
    """Markets missing a timing on a run date, which is why they drop out of the comparison."""
    def tagged(df: DataFrame, name: str) -> DataFrame:
        flags = {n: F.lit(n == name) for n in ("in_extraction", "in_market", "in_station")}
        return (df.where(F.col("market_code").isNotNull())
                .select(*KEYS, *[v.alias(k) for k, v in flags.items()]))

    union = (tagged(extraction, "in_extraction").unionByName(tagged(market, "in_market"))
             .unionByName(tagged(stations, "in_station")))
    present = union.groupBy(*KEYS).agg(*[F.bool_or(c).alias(c) for c in
                                         ("in_extraction", "in_market", "in_station")])
    return present.where(~(F.col("in_extraction") & F.col("in_market") & F.col("in_station")))


def market_stage_trend(extraction: DataFrame, days: int = 7) -> DataFrame:
    """Each day's mean extraction time per market against its trailing ``days``-day average.

    The average is over the daily means of run dates in the window ending on
    the day (days without runs are skipped).
    """
    daily = (extraction.where(F.col("market_code").isNotNull() & F.col("time_taken").isNotNull())
             .groupBy(*KEYS).agg(F.avg("time_taken").alias("daily")))
    day_no = F.datediff(F.col("run_date"), F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("market_code").orderBy(day_no)
         .rangeBetween(-(days - 1), 0))
    trend = daily.withColumn("avg_7d", F.avg("daily").over(w))
    return trend.select("market_code", "run_date", "daily", "avg_7d",
                        F.when(F.col("avg_7d") != 0, F.col("daily") / F.col("avg_7d"))
                        .alias("ratio"))


def market_turnaround(extraction: DataFrame, market: DataFrame, stations: DataFrame) -> DataFrame:
    """Per market and run date, the time from the first stage's start to the last stage's end,
    and how much of it no stage was running.

    Rows without a market code or with times that are invalid or run backwards
    are left out.  Rows are read by start; what lies between the latest end so
    far and the next start is idle.  If several stages end last, the later stage counts.
    """
    def clock(name: str) -> Column:
        valid = F.col(name).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
        return F.when(valid, F.try_to_timestamp(name, F.lit("yyyy-MM-dd HH:mm:ss")))

    names = ["extraction", "market", "station"]
    parts = [df.select("run_date", "market_code", clock("start_time").alias("start"), clock("end_time").alias("end"),
                       F.lit(i).alias("stage")) for i, df in enumerate([extraction, market, stations])]
    rows = parts[0].unionAll(parts[1]).unionAll(parts[2]).where("market_code is not null and end >= start").distinct()
    earlier = (Window.partitionBy("run_date", "market_code").orderBy("start", "end", "stage")
               .rowsBetween(Window.unboundedPreceding, -1))
    gap = F.greatest(F.lit(0), F.unix_seconds("start") - F.unix_seconds(F.max("end").over(earlier)))
    last = F.max(F.struct("end", "stage"))["stage"]
    return (rows.withColumn("gap", gap).groupBy("run_date", "market_code")
            .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"),
                 (F.unix_seconds(F.max("end")) - F.unix_seconds(F.min("start"))).alias("elapsed_seconds"),
                 F.sum("gap").alias("idle_seconds"), F.element_at(F.array(*map(F.lit, names)), last + 1).alias("last_stage")))
