"""Grouped aggregates over hourly and daily series.

Means skip nulls and are null when every input is null.  Wide statistics are
computed as one aggregate per series and reshaped afterwards, so rows are
never multiplied before the shuffle; Spark's partial aggregation reduces
each task's rows to one per group before anything is exchanged, which also
keeps a hot key from landing in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions.scalars import day_name, hour_day, offset_day, status_for, limit_for


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


#: Rows of hourly readings that one task groups.
TASK_ROWS = 1_000_000


def daily_station_mean(hourly: DataFrame, keys=("area_code", "station_code", "formula"),
                       ts: str = "measured_at", value: str = "value") -> DataFrame:
    """Mean and count of non-null hourly values per station, formula and calendar day.

    Hours whose time text could not be parsed have no day and are left out
    (after the aggregate, so the parse is not repeated in a pushed-down filter).
    """
    return (hourly.groupBy(*_keys(keys), F.to_date(F.col(ts)).alias("date"))
            .agg(F.avg(value).alias("mean"), F.count(value).alias("n_values"))
            .where(F.col("date").isNotNull()))


def cross_station_mean(daily: DataFrame, keys=("area_code", "formula"),
                       value: str = "mean") -> DataFrame:
    """Unweighted mean of station daily means (not a pooled mean of hours)."""
    return (daily.groupBy(*_keys(keys), "date")
            .agg(F.avg(value).alias("value"), F.count(value).alias("n_stations")))


def offset_day_mean(readings: DataFrame, keys=("area_code", "formula"), ts: str = "measured_at",
                    value: str = "value", cutoff_hours: int = 9) -> DataFrame:
    """Pooled mean of all readings in the day ending at ``cutoff_hours`` UTC.

    A reading at ``t`` belongs to day D when ``D-1 cutoff < t <= D cutoff``.
    Only days with a non-null value give a row.
    """
    return (readings.groupBy(*_keys(keys), offset_day(F.col(ts), cutoff_hours).alias("date"))
            .agg(F.avg(value).alias("value"), F.count(value).alias("n_readings"))
            .where(F.col("n_readings") > 0))


def week_ending(date_col) -> Column:
    """The Sunday closing the Monday-to-Sunday week of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.next_day(F.date_sub(d, 1), "Sun")


def weekly_mean(df: DataFrame, keys="area_code", date: str = "date",
                cols: Sequence[str] = ("no2", "o3")) -> DataFrame:
    """Monday-to-Sunday means labelled with the Sunday; empty weeks kept as null.

    Every week between a series' first and last week gets a row: each week
    with rows also gives those up to the next one, so ``df`` is read once.
    """
    k, week = _keys(keys), F.expr("INTERVAL 7 DAYS")
    weekly = (df.groupBy(*k, week_ending(date).alias("_own"))
              .agg(*[F.avg(c).alias(c) for c in cols]))
    following = F.date_sub(F.lead("_own").over(Window.partitionBy(*k).orderBy("_own")), 7)
    weeks = weekly.withColumn("_last", F.coalesce(following, "_own"))
    return (weeks.select("*", F.explode(F.sequence("_own", "_last", week)).alias("week_end"))
            .select(*k, "week_end", *[F.when(F.col("week_end") == F.col("_own"), F.col(c)).alias(c) for c in cols]))


def weekday_profile(df: DataFrame, keys="area_code", date: str = "date",
                    cols: Sequence[str] = ("no2", "o3")) -> DataFrame:
    """Mean per weekday (Monday = 0); always seven rows per series."""
    k = _keys(keys)
    prof = (df.groupBy(*k, F.weekday(date).alias("weekday"))
            .agg(*[F.avg(c).alias(c) for c in cols]))
    spine = (df.select(*k).distinct()
             .select(*k, F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")))
    names = F.element_at(F.array(*[F.lit(n) for n in
                                   ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                                    "Saturday", "Sunday")]), F.col("weekday") + 1)
    return (spine.join(prof, [*k, "weekday"], "left")
            .select(*k, "weekday", names.alias("day_name"), *cols))


def normal_year_profile(df: DataFrame, keys="area_code", date: str = "date",
                        cols: Sequence[str] = ("no2", "o3")) -> DataFrame:
    """Latest calendar year versus all earlier years, by month of weekly means.

    Weekly means are taken within each period's own rows; weeks without any
    value are dropped; months come from the week's Sunday.
    """
    k = _keys(keys)
    # A window finds the latest year beside the rows, so that ``df`` is read once.
    latest = F.max(F.year(date)).over(Window.partitionBy(*k))
    tagged = (df.select(*k, date, *cols, latest.alias("latest_year"))
              .withColumn("period", F.when(F.year(date) == F.col("latest_year"), "latest")
                          .otherwise("earlier")))
    weekly = (tagged.groupBy(*k, "period", week_ending(date).alias("week_end"))
              .agg(*[F.avg(c).alias(c) for c in cols])
              .where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])))
    return (weekly.groupBy(*k, "period", F.month("week_end").alias("month"))
            .agg(*[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("n_weeks")))


def _stack(df: DataFrame, keys: list[str], cols: Sequence[str], fields: Sequence[str],
           name: str = "column") -> DataFrame:
    """Turn per-column field groups ``<c>__<field>`` of a wide row into one row per column."""
    entries = [F.struct(F.lit(c).alias(name), *[F.col(f"{c}__{f}").alias(f) for f in fields])
               for c in cols]
    return df.select(*keys, F.inline(F.array(*entries)))


def summary_stats(df: DataFrame, keys="area_code", cols: Sequence[str] = ()) -> DataFrame:
    """Count, sample std and variance, min and max of each numeric column per series."""
    k = _keys(keys)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.stddev_samp(x).alias(f"{c}__stddev"),
                 F.var_samp(x).alias(f"{c}__variance"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.groupBy(*k).agg(*aggs)
    return _stack(wide, k, cols, ("n", "stddev", "variance", "min", "max"))


def _varies(x, other):
    """Whether ``x`` takes two values where ``other`` is present; sums of squares of a constant can round above 0."""
    paired = F.when(other.isNotNull(), x)
    return F.min(paired) < F.max(paired)


def correlation_matrix(df: DataFrame, keys="area_code", cols: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present.

    Each unordered pair is aggregated once (``regr_*`` skip rows with a
    null on either side) and mirrored.  A constant column or fewer than two
    pairs gives null instead of an error.
    """
    k = _keys(keys)
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for a, b in pairs:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        tag = f"{a}__{b}"
        aggs += [F.regr_count(y, x).alias(f"{tag}__n"), F.regr_sxy(y, x).alias(f"{tag}__sxy"),
                 F.regr_sxx(y, x).alias(f"{tag}__sxx"), F.regr_syy(y, x).alias(f"{tag}__syy"),
                 (_varies(x, y) & _varies(y, x)).alias(f"{tag}__varies")]
    wide = df.groupBy(*k).agg(*aggs)
    entries = []
    for a, b in pairs:
        tag = f"{a}__{b}"
        n, sxy, sxx, syy = (F.col(f"{tag}__{f}") for f in ("n", "sxy", "sxx", "syy"))
        varies = F.col(f"{tag}__varies")
        if a == b:
            r = F.when((n >= 2) & varies, F.lit(1.0))
        else:
            r = F.when((n >= 2) & varies, F.try_divide(sxy, F.sqrt(sxx * syy)))
        for first, second in ((a, b), (b, a)) if a != b else ((a, b),):
            entries.append(F.struct(F.lit(first).alias("column_a"), F.lit(second).alias("column_b"),
                                    r.alias("r"), n.cast("bigint").alias("n_pairs")))
    return wide.select(*k, F.inline(F.array(*entries)))


def missing_report(df: DataFrame, keys="area_code", date: str = "date",
                   cols: Sequence[str] = ()) -> DataFrame:
    """Per series and column: rows, missing count, the missing dates (ascending), completeness."""
    k = _keys(keys)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__n_missing"),
                 F.array_sort(F.collect_list(F.when(F.col(c).isNull(), F.col(date))))
                 .alias(f"{c}__missing_dates")]
    wide = df.groupBy(*k).agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col("n_rows"),
                        F.col(f"{c}__n_missing").alias("n_missing"),
                        F.col(f"{c}__missing_dates").alias("missing_dates"),
                        (F.col(f"{c}__n_missing") == 0).alias("complete")) for c in cols]
    return wide.select(*k, F.inline(F.array(*entries)))


def with_status(daily: DataFrame, formula: str = "formula", value: str = "value") -> DataFrame:
    """Add the Good/Bad status against the formula's limit."""
    return daily.withColumn("status", status_for(F.col(value), limit_for(F.col(formula))))


def limit_exceedance(status_rows: DataFrame, keys=("area_code", "formula"),
                     date: str = "date") -> DataFrame:
    """Days with a status, Bad days and their share per series and month."""
    k = _keys(keys)
    return (status_rows.groupBy(*k, F.trunc(date, "month").alias("month"))
            .agg(F.count("status").alias("n_days"),
                 F.count_if(F.col("status") == "Bad").alias("n_bad"))
            .withColumn("share_bad", F.try_divide(F.col("n_bad").cast("double"), F.col("n_days"))))


def station_hour_coverage(latest: DataFrame) -> DataFrame:
    """Hours with a value and with a null per station, formula and UTC day of the hour."""
    return (latest.groupBy("station_code", "formula", hour_day(F.col("measured_at")).alias("date"))
            .agg(F.max("area_code").alias("area_code"),
                 F.count("value").alias("n_hours"),
                 F.count_if(F.col("value").isNull()).alias("n_null"))
            .withColumn("complete", F.col("n_hours") == 24)
            .select("area_code", "station_code", "formula", "date", "n_hours", "n_null", "complete"))


def lateness_profile(readings: DataFrame) -> DataFrame:
    """How late readings arrive per area, and how many hour keys were redelivered.

    One pass: a key-level aggregate (partial sums per station, formula and
    hour) feeds a small area-level aggregate.  A task gets about ``TASK_ROWS`` rows,
    so that its memory does not grow with the table.
    """
    tasks = max(-(-readings.count() // TASK_ROWS), readings.sparkSession.sparkContext.defaultParallelism)
    late = F.expr("(unix_micros(received_at) - unix_micros(measured_at)) div 1000000")
    staged = readings.select("area_code", "station_code", F.upper(F.trim("formula")).alias("f"),
                             "measured_at", "reading_id", late.alias("lateness"))
    per_key = (staged.repartition(tasks, "station_code", "f", "measured_at")
               .groupBy("area_code", "station_code", "f", "measured_at")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("lateness") > 3600).alias("n1h"),
                    F.count_if(F.col("lateness") > 86400).alias("n1d"),
                    F.max("lateness").alias("mx"),
                    (F.min("reading_id") < F.max("reading_id")).alias("redelivered")))
    return (per_key.groupBy("area_code")
            .agg(F.sum("n").alias("n_rows"), F.sum("n1h").alias("n_late_1h"),
                 F.sum("n1d").alias("n_late_1d"), F.max("mx").alias("max_lateness_s"),
                 F.count_if("redelivered").alias("n_redelivered")))


def calendar_parts(df: DataFrame, date: str = "date") -> DataFrame:
    """Weekday (Monday = 0), month, year and full day and month names per distinct date."""
    return (df.select(date).distinct()
            .select(date, F.weekday(date).alias("weekday"), F.month(date).alias("month"),
                    F.year(date).alias("year"), day_name(F.col(date)).alias("day_name"),
                    F.date_format(date, "MMMM").alias("month_name")))
