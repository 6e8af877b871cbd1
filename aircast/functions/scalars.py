"""Scalar column expressions used across the pipeline.

All functions take and return :class:`pyspark.sql.Column` objects built from
``pyspark.sql.functions``; nothing here runs Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aircast.spec import LIMITS

__all__ = [
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "to_number", "to_integer", "parse_export_time",
    "parse_compact_date", "iso_text", "day_name", "month_name", "weekday_index",
    "cyclical_columns", "one_hot_columns", "utc_date", "offset_day", "hour_day",
    "status_for", "band_for", "limit_for", "extract_number", "feed_to_archive_units",
    "display_unit_columns", "normalize_formula", "nan_to_null",
]

# A plain decimal number: optional sign, digits with an optional fraction, or a leading point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# First number inside free text (sign kept for integers and decimals).
NUMBER_IN_TEXT = r"[-+]?([0-9]+(\.[0-9]+)?|\.[0-9]+)"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null so that means skip it instead of propagating it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_number(c) -> Column:
    """Trimmed text to double; blank, NaN, n/a or any non-decimal text is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_integer(c) -> Column:
    """Trimmed text to bigint; blank or non-integer text is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_export_time(c) -> Column:
    """Wall-clock timestamp_ntz from ``yyyyMMdd HH:mm`` or ISO 8601 text.

    The ISO offset is dropped without converting, so both layouts give the
    time as written.  Text matching neither layout, or naming a day or hour
    that does not exist, gives null.  Fields are cut at fixed positions
    once the layout is recognised and combined with
    ``try_make_timestamp_ntz``, so the session time zone never shifts them.
    """
    t = F.trim(_col(c))
    compact = r"^[0-9]{8} [0-9]{2}:[0-9]{2}$"
    iso = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
           r"(Z|[+-][0-9]{2}:?[0-9]{2})?$")

    def cut(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    zero = F.lit(0).cast("decimal(16,6)")
    iso_secs = F.when(F.substring(t, 17, 1) == ":",
                      F.regexp_extract(t, r"^.{17}([0-9]{2}(\.[0-9]+)?)", 1).cast("decimal(16,6)")
                      ).otherwise(zero)
    return (F.when(t.rlike(compact),
                   F.try_make_timestamp_ntz(cut(1, 4), cut(5, 2), cut(7, 2), cut(10, 2), cut(13, 2), zero))
            .when(t.rlike(iso),
                  F.try_make_timestamp_ntz(cut(1, 4), cut(6, 2), cut(9, 2), cut(12, 2), cut(15, 2),
                                           iso_secs)))


def parse_compact_date(c) -> Column:
    """``yyyymmdd`` digits (number or text) to a date; invalid days give null."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def iso_text(c) -> Column:
    """Date as ``yyyy-MM-dd`` text, null for null."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def day_name(c) -> Column:
    """Full English day name (Monday ... Sunday)."""
    return F.date_format(_col(c), "EEEE")


def month_name(c) -> Column:
    """Full English month name (January ... December)."""
    return F.date_format(_col(c), "MMMM")


def weekday_index(c) -> Column:
    """Weekday with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(c))


def cyclical_columns(date_col) -> list[Column]:
    """Sine and cosine of the weekday (period 7) and month (period 12)."""
    d = _col(date_col)
    wd = F.weekday(d).cast("double")
    mo = (F.month(d) - 1).cast("double")
    return [
        F.sin(F.lit(2 * math.pi) * wd / 7).alias("weekday_sin"),
        F.cos(F.lit(2 * math.pi) * wd / 7).alias("weekday_cos"),
        F.sin(F.lit(2 * math.pi) * mo / 12).alias("month_sin"),
        F.cos(F.lit(2 * math.pi) * mo / 12).alias("month_cos"),
    ]


def one_hot_columns(date_col) -> list[Column]:
    """Seven weekday and twelve month indicators as doubles, none dropped."""
    d = _col(date_col)
    cols = [(F.weekday(d) == k).cast("double").alias(f"weekday_{k}") for k in range(7)]
    cols += [(F.month(d) == m).cast("double").alias(f"month_{m}") for m in range(1, 13)]
    return cols


def utc_date(ts, shift_micros: int = 0) -> Column:
    """UTC calendar date of an instant plus a shift, by integer arithmetic.

    Independent of ``spark.sql.session.timeZone``.
    """
    micros = F.unix_micros(_col(ts).cast("timestamp")) + F.lit(shift_micros)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def offset_day(ts, cutoff_hours: int = 9) -> Column:
    """Day D with ``D-1 cutoff < ts <= D cutoff`` (UTC): a half-open day ending at the cutoff."""
    return F.date_add(utc_date(ts, -cutoff_hours * _MICROS_PER_HOUR - 1), 1)


def hour_day(ts) -> Column:
    """UTC date of the hour that ends at ``ts``."""
    return utc_date(ts, -_MICROS_PER_HOUR)


def normalize_formula(c) -> Column:
    """Trimmed, upper-case formula code."""
    return F.upper(F.trim(_col(c)))


def limit_for(formula) -> Column:
    """The daily limit of a formula from the shared limits table, null if none."""
    f = _col(formula)
    expr = None
    for name, limit in LIMITS.items():
        expr = (F.when(f == name, F.lit(limit)) if expr is None
                else expr.when(f == name, F.lit(limit)))
    return expr


def status_for(value, limit) -> Column:
    """'Good' when the half-even rounded value is below the limit, else 'Bad'."""
    v = _col(value)
    return F.when(v.isNull() | _col(limit).isNull(), F.lit(None).cast("string")) \
        .when(F.bround(v, 0) < _col(limit), F.lit("Good")).otherwise(F.lit("Bad"))


def band_for(value, limit) -> Column:
    """1 below the limit, 2 below twice the limit, 3 otherwise (unrounded)."""
    v, lim = _col(value), _col(limit)
    return (F.when(v.isNull() | lim.isNull(), F.lit(None).cast("int"))
            .when(v < lim, F.lit(1)).when(v < lim * 2, F.lit(2)).otherwise(F.lit(3)))


def extract_number(c) -> Column:
    """First number in a text as a double (sign kept), null when there is none."""
    m = F.regexp_extract(_col(c), NUMBER_IN_TEXT, 0)
    return F.when(m != "", m.try_cast("double"))


def feed_to_archive_units(mode: str = "truncate") -> list[Column]:
    """Feed weather (km/h, °C, km, mm, hPa, %, W/m²) to the archive's integer units.

    ``truncate`` rounds toward zero, as the live refresh does.  ``round``
    rounds half to even, rounding pressure to whole hPa before scaling, as
    the year-ago refresh does.  The order of operations is kept
    (``windspeed / 3.6 * 10``).
    """
    if mode not in ("truncate", "round"):
        raise ValueError("mode must be 'truncate' or 'round'")
    def conv(e: Column) -> Column:
        return e.cast("bigint") if mode == "truncate" else F.bround(e, 0).cast("bigint")

    if mode == "truncate":
        pressure = F.col("sealevelpressure") * 10
    else:
        pressure = F.bround(F.col("sealevelpressure"), 0) * 10
    return [
        conv(F.col("windspeed") / 3.6 * 10).alias("wind_speed"),
        conv(F.col("temp") * 10).alias("mean_temp"),
        conv(F.col("solarradiation")).alias("global_radiation"),
        conv(F.col("precip") * 10).alias("precipitation"),
        conv(pressure).alias("pressure"),
        conv(F.col("visibility") * 10).alias("minimum_visibility"),
        conv(F.col("humidity")).alias("humidity"),
    ]


def display_unit_columns() -> list[Column]:
    """Panel tenths back to display units, half-even; wind keeps one decimal."""
    def r(c: str) -> Column:
        return F.bround(F.col(c) * 0.1, 0).cast("bigint")

    return [
        r("mean_temp").alias("temp_c"),
        F.col("humidity").cast("bigint").alias("humidity_pct"),
        r("pressure").alias("pressure_hpa"),
        r("precipitation").alias("precipitation_mm"),
        F.col("global_radiation").cast("bigint").alias("radiation"),
        F.bround(F.col("wind_speed") * 0.1, 1).alias("wind_ms"),
    ]
