"""Summary tables over the clean request table.

Counts are one aggregation over the clean table, combined map-side before
the shuffle, so a hot complaint type or agency never reaches a reducer as
raw rows.  Exact quantiles come from a two-phase computation whose largest
task is bounded by a group's distinct values (see ``group_quantiles``).  The
small per-group results are then joined or ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicflow.functions.quantiles import DEFAULT_SKETCH_K, sketch_hours
from civicflow.functions.times import (
    hundredths_to_hours, month_start, timestamp_lit, whole_hours_between,
)
from civicflow.operators.group_quantiles import exact_quantiles
from civicflow.schema import HEATING_TYPE, MISSING_BOROUGH_LABEL

PAIR = ("agency", "complaint_type")
STAT_COLUMNS = ("closed_count", "median_response_time_hours", "p90_response_hours",
                "open_count", "median_open_age_hours")

_H100 = "_hours_x100"
_AGE = "_open_age"


def _stat_inputs(clean: DataFrame, as_of: str | None, *keys: Column | str) -> DataFrame:
    """Group keys plus resolution hundredths and open age (none without ``as_of``)."""
    is_open = F.col("closed_at").isNull()
    age = (F.lit(None).cast("bigint") if as_of is None
           else F.when(is_open, whole_hours_between("created_at", timestamp_lit(as_of))))
    return clean.select(
        *keys, "complaint_id", "closed_at",
        (F.col("response_time_hours") * 100).cast("bigint").alias(_H100), age.alias(_AGE))


# Salt buckets of the approximate summaries: a hot group's rows are sketched
# in this many parts in parallel, and its final merge combines this many sketches.
SKETCH_SALTS = 64


def _approx_grouped(inputs: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Counts and KLL-sketch quantiles per group, merged in two levels.

    Sketches are built per (group, salt) - combined map-side, then shuffled
    by salt so a hot group spreads over ``SKETCH_SALTS`` reducers - and the
    per-salt sketches are merged per group.  Quantiles are observed values.
    """
    is_open = F.col("closed_at").isNull()
    salted = inputs.withColumn("_salt", F.pmod(F.xxhash64("complaint_id"), F.lit(SKETCH_SALTS)))
    parts = salted.groupBy(*keys, "_salt").agg(
        F.count("closed_at").alias("_closed"), F.count_if(is_open).alias("_open"),
        F.kll_sketch_agg_bigint(_H100, k).alias("_hs"), F.count(_H100).alias("_hn"),
        F.kll_sketch_agg_bigint(_AGE, k).alias("_as"), F.count(_AGE).alias("_an"))
    merged = parts.groupBy(*keys).agg(
        F.sum("_closed").alias("closed_count"), F.sum("_open").alias("open_count"),
        F.kll_merge_agg_bigint("_hs").alias("_hs"), F.sum("_hn").alias("_hn"),
        F.kll_merge_agg_bigint("_as").alias("_as"), F.sum("_an").alias("_an"))
    age = F.when(F.col("_an") > 0, F.kll_sketch_get_quantile_bigint("_as", F.lit(0.5)))
    return merged.select(
        *keys, F.col("closed_count").cast("bigint").alias("closed_count"),
        sketch_hours(F.col("_hs"), F.col("_hn"), 0.5).alias("median_response_time_hours"),
        sketch_hours(F.col("_hs"), F.col("_hn"), 0.9).alias("p90_response_hours"),
        F.col("open_count").cast("bigint").alias("open_count"),
        age.cast("decimal(10,2)").alias("median_open_age_hours"))


def _exact_grouped(inputs: DataFrame, keys: list[str]) -> DataFrame:
    """Closed and open counts and exact quantiles per group, in one two-phase pass.

    A closed row contributes its resolution hundredths and an open row its
    age, tagged by kind, so one per-(group, kind, value) count and one
    running count give both the counts and every quantile.
    """
    is_open = F.col("closed_at").isNull()
    tagged = inputs.select(
        *keys, F.when(is_open, F.lit("age")).otherwise(F.lit("hours")).alias("_kind"),
        F.when(is_open, F.col(_AGE)).otherwise(F.col(_H100)).alias("_value"))
    q = exact_quantiles(tagged, [*keys, "_kind"], "_value", cluster=keys)
    hours, age = F.col("_kind") == "hours", F.col("_kind") == "age"
    median_h = hundredths_to_hours(F.floor((F.col("_lo") + F.col("_hi") + 1) / 2))
    median_a = ((F.col("_lo") + F.col("_hi")).cast("decimal(20,0)") / F.lit(2)).cast("decimal(10,2)")
    return q.groupBy(*keys).agg(
        F.coalesce(F.max(F.when(hours, F.col("_rows"))), F.lit(0)).alias("closed_count"),
        F.max(F.when(hours, median_h)).alias("median_response_time_hours"),
        F.max(F.when(hours, hundredths_to_hours(F.col("_p90")))).alias("p90_response_hours"),
        F.coalesce(F.max(F.when(age, F.col("_rows"))), F.lit(0)).alias("open_count"),
        F.max(F.when(age, median_a)).alias("median_open_age_hours"))


def hours_quantiles(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median and 90th percentile of the resolution hours per group of ``keys``."""
    return _exact_grouped(_stat_inputs(clean.where(F.col("closed_at").isNotNull()), None, *keys), keys).select(
        *keys, "median_response_time_hours", "p90_response_hours")


def _grouped(inputs: DataFrame, keys: list[str], approx: bool, k: int) -> DataFrame:
    """Counts and quantiles per group of ``keys``.

    Exact quantiles come from :func:`exact_quantiles` (two phases, bounded by
    distinct values); approximate ones from salted, two-level KLL sketches
    (bounded memory per group whatever its values).
    """
    return _approx_grouped(inputs, keys, k) if approx else _exact_grouped(inputs, keys)


def closed_stats_monthly(clean: DataFrame, approx: bool = False,
                         k: int = DEFAULT_SKETCH_K) -> DataFrame:
    """Closed count, median and p90 hours per agency, type and closing month."""
    keys = [*PAIR, "month"]
    inputs = _stat_inputs(clean.where(F.col("closed_at").isNotNull()), None,
                          *PAIR, month_start("closed_at").alias("month"))
    out = _grouped(inputs, keys, approx, k)
    return out.select(*keys, "closed_count", "median_response_time_hours", "p90_response_hours")


def open_backlog_stats(clean: DataFrame, as_of: str, approx: bool = False,
                       k: int = DEFAULT_SKETCH_K) -> DataFrame:
    """Open count and median open age in hours per agency and type at ``as_of``."""
    inputs = _stat_inputs(clean.where(F.col("closed_at").isNull()), as_of, *PAIR)
    out = _grouped(inputs, list(PAIR), approx, k)
    return out.select(*PAIR, "open_count", "median_open_age_hours")


def median_open_age(clean: DataFrame, as_of: str) -> DataFrame:
    """One row: the median open age in hours at ``as_of`` over all open requests, null if there are none."""
    inputs = _stat_inputs(clean.where(F.col("closed_at").isNull()), as_of, F.lit(0).alias("_all"))
    return _exact_grouped(inputs, ["_all"]).agg(F.max("median_open_age_hours").alias("median_open_age_hours"))


def agency_performance(clean: DataFrame, as_of: str, approx: bool = False,
                       k: int = DEFAULT_SKETCH_K) -> DataFrame:
    """Monthly closed statistics per agency and type, beside the open backlog.

    Equivalent to a null-safe full outer join of :func:`closed_stats_monthly`
    and :func:`open_backlog_stats`, computed from one projection of the
    clean table: open requests have no closing month, so grouping by
    (agency, type, closing month) puts them in the pair's null-month group.
    A window over the small grouped result then repeats each pair's open
    snapshot on its month rows, and the null-month row survives only for
    pairs that never closed a request.
    """
    keys = [*PAIR, "month"]
    inputs = _stat_inputs(clean, as_of, *PAIR, month_start("closed_at").alias("month"))
    grouped = _grouped(inputs, keys, approx, k)
    pair = Window.partitionBy(*PAIR)
    spread = grouped.withColumns({
        "open_count": F.max("open_count").over(pair),
        "median_open_age_hours": F.max("median_open_age_hours").over(pair),
        "_pair_closed": F.max("closed_count").over(pair),
    })
    return (spread.where(F.col("month").isNotNull() | (F.col("_pair_closed") == 0))
                  .select(*PAIR, "month", *STAT_COLUMNS))


def borough_metrics(clean: DataFrame, as_of: str, approx: bool = False,
                    k: int = DEFAULT_SKETCH_K) -> DataFrame:
    """Closed and open counts and quantiles per borough and type, all periods."""
    keys = ["borough", "complaint_type"]
    inputs = _stat_inputs(clean, as_of, *keys)
    return _grouped(inputs, keys, approx, k).select(*keys, *STAT_COLUMNS)


def channel_trends(clean: DataFrame) -> DataFrame:
    """Requests per intake channel and creation month; nulls are groups."""
    return (clean.groupBy("intake_channel", month_start("created_at").alias("month"))
                 .agg(F.count(F.lit(1)).alias("complaint_count")))


def channel_share(trends: DataFrame) -> DataFrame:
    """Each channel's share of its creation month's requests."""
    month = Window.partitionBy("month")
    return (trends.where(F.col("month").isNotNull())
                  .select("month", "intake_channel", "complaint_count",
                          (F.col("complaint_count") / F.sum("complaint_count").over(month))
                          .alias("share")))


def daily_category_volume(clean: DataFrame, category: str = HEATING_TYPE) -> DataFrame:
    """Requests of one complaint type per creation day (exact, case-sensitive match)."""
    return (clean.where(F.col("complaint_type") == F.lit(category))
                 .groupBy(F.to_date("created_at").alias("date"))
                 .agg(F.count(F.lit(1)).alias("complaint_count")))


def borough_weighted_median(boroughs: DataFrame,
                            missing_label: str = MISSING_BOROUGH_LABEL) -> DataFrame:
    """Closure-weighted mean of per-type median hours for each borough.

    A null borough is reported under ``missing_label``.  This is a weighted
    mean of medians, not a pooled median.
    """
    has_median = F.col("median_response_time_hours").isNotNull()
    weight = F.when(has_median, F.col("closed_count"))
    weighted = F.when(has_median, F.col("median_response_time_hours") * F.col("closed_count"))
    totals = (boroughs
              .groupBy(F.coalesce("borough", F.lit(missing_label)).alias("borough"))
              .agg(F.sum(weighted).alias("_num"), F.sum(weight).alias("_den")))
    return totals.select(
        "borough",
        F.when(F.col("_den") > 0,
               F.col("_num").cast("double") / F.col("_den").cast("double"))
         .alias("weighted_median_hours"),
        F.coalesce(F.col("_den"), F.lit(0)).cast("bigint").alias("closed_count"))


def previous_month_start(as_of: str) -> Column:
    """First instant of the last complete month before ``as_of``."""
    return F.add_months(F.date_trunc("month", timestamp_lit(as_of)), -1).cast("timestamp")


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _closed_last_month(as_of: str) -> Column:
    """Whether a request was closed in the last complete month before ``as_of``."""
    month = previous_month_start(as_of)
    return (F.col("closed_at") >= month) & (F.col("closed_at") < F.add_months(month, 1).cast("timestamp"))


def slowest_agencies(clean: DataFrame, as_of: str, k: int = 10, min_closed: int = 10) -> DataFrame:
    """The k pairs with the highest median hours in the last complete month.

    Only that month's closures are read beyond the filter.
    """
    month_rows = closed_stats_monthly(clean.where(_closed_last_month(as_of))).where(
        (F.col("closed_count") >= min_closed) & F.col("median_response_time_hours").isNotNull())
    order = [F.col("median_response_time_hours").desc(),
             F.col("agency").asc_nulls_last(), F.col("complaint_type").asc_nulls_last()]
    return _ranked(month_rows, order, k).select(
        F.col("rank").cast("int"), "agency", "complaint_type", "closed_count",
        "median_response_time_hours", "p90_response_hours")


def backlog_by_agency(clean: DataFrame, as_of: str, k: int = 10, min_closed: int = 10) -> DataFrame:
    """Open backlog per agency over its pairs qualifying in the last complete month.

    A pair qualifies with ``min_closed`` closures in that month.
    """
    pairs = clean.groupBy(*PAIR).agg(F.count_if(_closed_last_month(as_of)).alias("_closed"),
                                     F.count_if(F.col("closed_at").isNull()).alias("_open"))
    per_agency = pairs.where(F.col("_closed") >= min_closed).groupBy("agency").agg(
        F.sum("_open").alias("open_backlog"), F.count(F.lit(1)).alias("pairs"))
    order = [F.col("open_backlog").desc(), F.col("agency").asc_nulls_last()]
    return _ranked(per_agency, order, k).select(
        F.col("rank").cast("int"), "agency", "open_backlog", "pairs")


def instant_closures(clean: DataFrame, max_seconds: int = 59) -> DataFrame:
    """Agency, type and closing-month groups with closures within a minute."""
    seconds = F.unix_timestamp("closed_at") - F.unix_timestamp("created_at")
    closed = clean.where(F.col("closed_at").isNotNull()).select(
        *PAIR, month_start("closed_at").alias("month"),
        seconds.between(0, max_seconds).alias("_instant"))
    grouped = closed.groupBy(*PAIR, "month").agg(
        F.count_if("_instant").alias("instant_count"),
        F.count(F.lit(1)).alias("closed_count"))
    return (grouped.where(F.col("instant_count") > 0)
                   .withColumn("share", F.col("instant_count") / F.col("closed_count")))


def mart_reconciliation(performance: DataFrame, clean: DataFrame) -> DataFrame:
    """Compare the agency summary's counts with the clean table's, per pair."""
    mart = performance.groupBy(*PAIR).agg(
        F.sum("closed_count").cast("bigint").alias("mart_closed"),
        F.max("open_count").alias("mart_open"))
    actual = clean.groupBy(*PAIR).agg(
        F.count("closed_at").alias("clean_closed"),
        F.count_if(F.col("closed_at").isNull()).alias("clean_open"))
    m, a = mart.alias("m"), actual.alias("a")
    joined = m.join(a, [F.col(f"m.{c}").eqNullSafe(F.col(f"a.{c}")) for c in PAIR], "full")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
              for c in ("mart_closed", "mart_open", "clean_closed", "clean_open")}
    out = joined.select(
        *[F.coalesce(F.col(f"m.{c}"), F.col(f"a.{c}")).alias(c) for c in PAIR],
        *[v.alias(k) for k, v in counts.items()])
    return out.withColumn(
        "consistent",
        (F.col("mart_closed") == F.col("clean_closed")) & (F.col("mart_open") == F.col("clean_open")))


def closure_within_target(clean: DataFrame, target_hours: int = 72) -> DataFrame:
    """Share of closed requests resolved within ``target_hours``, per agency, type and closing month.

    Closures without a usable duration are counted but not measured; the share
    is null where none is measured.
    """
    hours = F.col("response_time_hours")
    counts = (clean.where(F.col("closed_at").isNotNull())
                   .groupBy(*PAIR, month_start("closed_at").alias("month"))
                   .agg(F.count(F.lit(1)).alias("closed_count"), F.count(hours).alias("measured_count"),
                        F.count_if(hours <= target_hours).alias("within_target_count")))
    return counts.withColumn("within_target_share", F.try_divide("within_target_count", "measured_count"))


def channel_by_borough(clean: DataFrame) -> DataFrame:
    """Requests per borough and intake channel, with the channel's share of its borough."""
    counts = clean.groupBy("borough", "intake_channel").agg(F.count(F.lit(1)).alias("complaint_count"))
    total = F.sum("complaint_count").over(Window.partitionBy("borough"))
    return counts.withColumn("share", F.col("complaint_count") / total)


# Upper bounds, in whole hours, of the open-age bands; older requests fall in the last band.
AGE_BANDS = (("under 1 day", 24), ("1-7 days", 168), ("7-30 days", 720), ("30-90 days", 2160))
OLDEST_BAND = "90 days or more"


def backlog_age_bands(clean: DataFrame, as_of: str) -> DataFrame:
    """Open requests per agency, type and age band at ``as_of``.

    A request without a creation time has no age and is counted under a
    null band.
    """
    age = whole_hours_between("created_at", timestamp_lit(as_of))
    band = F.when(age.isNull(), F.lit(None).cast("string"))
    for label, limit in AGE_BANDS:
        band = band.when(age < limit, F.lit(label))
    band = band.otherwise(F.lit(OLDEST_BAND))
    return (clean.where(F.col("closed_at").isNull())
                 .groupBy(*PAIR, band.alias("age_band"))
                 .agg(F.count(F.lit(1)).alias("open_count")))


def resolution_trend(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of median resolution hours per agency and type.

    Reads the closed statistics per (agency, type, month); the previous month
    is the pair's latest earlier month with closures, whatever the gap.
    """
    pair = Window.partitionBy(*PAIR).orderBy("month")
    previous = F.lag("median_response_time_hours").over(pair)
    return monthly.select(
        *PAIR, "month", "closed_count", "median_response_time_hours",
        previous.alias("previous_median_hours"),
        (F.col("median_response_time_hours") - previous).alias("median_change_hours"))
