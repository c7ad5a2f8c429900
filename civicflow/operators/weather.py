"""Daily temperature series and its comparison with heating-request volume.

Weather payloads hold one day per position of parallel arrays.  The series
is bounded by the number of days in the requested range, so joining it to
the (day-grained) request counts is a join of two small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from civicflow.functions.times import parse_date_text
from civicflow.operators import metrics
from civicflow.schema import HEATING_TYPE

# Daily variables a weather payload carries beside its time array.
DAILY_VARIABLES = ("temperature_2m_max", "temperature_2m_min", "temperature_2m_mean")


def transpose_parallel_arrays(fetches: DataFrame, payload: str = "daily",
                              variables=DAILY_VARIABLES) -> DataFrame:
    """One row per fetch and position of its time array.

    Values beyond the end of a shorter array, or of a null array, are null;
    values past the end of the time array are dropped; a null or empty time
    array gives no row.
    """
    exploded = fetches.select(
        "fetch_id", F.col(payload).alias("_payload"),
        F.posexplode(F.col(f"{payload}.time")).alias("position", "time"))
    return exploded.select(
        "fetch_id", "position", "time",
        *[F.get(F.col(f"_payload.{v}"), F.col("position")).alias(v) for v in variables])


def latest_fetch(fetches: DataFrame, payload: str = "daily") -> DataFrame:
    """The fetch with the greatest fetch time (then id) whose payload is present."""
    newest = (fetches.where(F.col(payload).isNotNull())
                     .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_k"))
                     .select(F.col("_k.fetch_id").alias("fetch_id")))
    # One row by construction, so broadcasting it is always safe.
    return fetches.join(F.broadcast(newest), "fetch_id", "left_semi")


def daily_series(fetches: DataFrame, start: str, end: str, today: str,
                 variables=DAILY_VARIABLES) -> DataFrame:
    """Daily temperatures for ``[start, min(end, today)]`` from the latest fetch.

    Positions whose time text is not a valid ``yyyy-MM-dd`` date are skipped;
    a date that occurs twice keeps its first position.  Values are not rounded.
    """
    rows = transpose_parallel_arrays(latest_fetch(fetches), variables=variables)
    last = F.least(F.lit(end).cast("date"), F.lit(today).cast("date"))
    dated = (rows.withColumn("date", parse_date_text("time"))
                 .where(F.col("date").between(F.lit(start).cast("date"), last)))
    first = Window.partitionBy("date").orderBy("position")
    return (dated.withColumn("_n", F.row_number().over(first))
                 .where(F.col("_n") == 1)
                 .select("date", *variables))


def daily_volume_vs_weather(series: DataFrame, volume: DataFrame,
                            variables=DAILY_VARIABLES) -> DataFrame:
    """Every series day with its temperatures (2 places) and request count (0 if quiet)."""
    joined = series.join(volume, "date", "left")
    return joined.select(
        "date", *[F.round(v, 2).alias(v) for v in variables],
        F.coalesce(F.col("complaint_count"), F.lit(0)).cast("bigint").alias("complaint_count"))


def heat_temperature_correlation(comparison: DataFrame,
                                 temperature: str = "temperature_2m_mean") -> DataFrame:
    """Pearson correlation of daily request count and temperature.

    Null when fewer than two days have a temperature or either series is constant.
    """
    rows = comparison.where(F.col(temperature).isNotNull())
    count = F.col("complaint_count").cast("double")
    stats = rows.agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_pop(count, F.col(temperature)).alias("_covariance"),
        (F.stddev_pop(count) * F.stddev_pop(temperature)).alias("_spread"),
        ((F.min(count) < F.max(count)) & (F.min(temperature) < F.max(temperature))).alias("_varies"))
    return stats.select(
        "days",
        F.when((F.col("days") >= 2) & F.col("_varies"), F.try_divide("_covariance", "_spread"))
         .alias("correlation"))


def heat_days_missing_weather(volume: DataFrame, series: DataFrame) -> DataFrame:
    """Request days (or a null day) with no row in the temperature series."""
    return volume.join(series.select("date"), "date", "left_anti").select("date", "complaint_count")


def heat_response_by_temperature(series: DataFrame, clean: DataFrame, band_width: int = 5) -> DataFrame:
    """Heating requests and their resolution hours by how cold the day of creation was.

    A day belongs to the band of ``band_width`` degrees that holds its mean
    temperature, lower bound included; days without a mean form a band of
    their own.  Quiet days count, and requests created on no day of the series
    are left out.
    """
    band = (F.floor(F.col("temperature_2m_mean") / band_width) * band_width).cast("int")
    days = series.select("date", band.alias("band_start"))
    requests = (clean.where(F.col("complaint_type") == HEATING_TYPE)
                     .withColumn("date", F.to_date("created_at")).join(days, "date"))
    volume = requests.groupBy("date").agg(F.count(F.lit(1)).alias("_requests"))
    counts = days.join(volume, "date", "left").groupBy("band_start").agg(
        F.count(F.lit(1)).alias("days"), F.coalesce(F.sum("_requests"), F.lit(0)).alias("complaint_count"))
    hours = metrics.hours_quantiles(requests, ["band_start"]).withColumnRenamed("band_start", "_band")
    return counts.join(hours, F.col("band_start").eqNullSafe(F.col("_band")), "left").select(
        "band_start", "days", "complaint_count", (F.col("complaint_count") / F.col("days")).alias("complaints_per_day"),
        "median_response_time_hours", "p90_response_hours")


def heat_volume_forecast(comparison: DataFrame, first: str, memory_days: int = 42,
                         temperature: str = "temperature_2m_mean") -> DataFrame:
    """Heating requests to expect on each day from ``first`` on, by its temperature.

    A line through the counts and temperatures of the ``memory_days`` before
    the day gives the forecast, so it follows the season and never looks at the
    day's own count or later ones.  Where those days show no such line, their
    mean count stands in, or 0 if there are none.  A day without a temperature
    has no forecast.  The window runs over one row per day.
    """
    before = Window.orderBy("date").rowsBetween(-memory_days, -1)
    known = F.when(F.col(temperature).isNotNull(), F.col("complaint_count").cast("double"))
    line = (F.regr_intercept(known, F.col(temperature)).over(before)
            + F.regr_slope(known, F.col(temperature)).over(before) * F.col(temperature))
    usual = F.avg("complaint_count").over(before)
    expected = F.greatest(F.coalesce(line, usual, F.lit(0.0)), F.lit(0.0))
    return (comparison.withColumn("expected_count", F.when(F.col(temperature).isNotNull(), expected))
                      .where(F.col("date") >= F.lit(first).cast("date"))
                      .select("date", temperature, "complaint_count", "expected_count"))
