"""Projections, filters and reshaping shared by several jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, mapping: Mapping[str, str | None],
                    types: Mapping[str, str] | None = None) -> DataFrame:
    """Select, rename and order columns in one projection.

    ``mapping`` maps output names to source names in output order; a source
    of ``None`` (or one the input lacks) gives a typed null column, so files
    whose columns differ come out with one schema.
    """
    types = types or {}
    cols = []
    for out, src in mapping.items():
        if src is not None and src in df.columns:
            c = F.col(src)
            cols.append((c.cast(types[out]) if out in types else c).alias(out))
        else:
            cols.append(F.lit(None).cast(types.get(out, "string")).alias(out))
    return df.select(*cols)


def trailing_days(df: DataFrame, as_of: dt.date, days: int = 7, date: str = "date") -> DataFrame:
    """Rows with ``as_of - days <= date <= as_of`` (``days + 1`` calendar days)."""
    return df.where(F.col(date).between(F.date_sub(F.lit(as_of), days), F.lit(as_of)))


def unpivot_stations(df: DataFrame, ids: Sequence[str], stations: Sequence[str],
                     name: str = "station", value: str = "value") -> DataFrame:
    """Wide station columns to ``(ids..., station, value)`` rows; nulls are kept."""
    present = [s for s in stations if s in df.columns]
    return df.unpivot(list(ids), present, name, value)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every column present, and a one-row report of kept and dropped counts."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    flagged = df.withColumn("_complete", complete)
    report = flagged.agg(F.count(F.lit(1)).alias("rows_before"),
                         F.count_if("_complete").alias("rows_after")) \
        .withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))
    return flagged.where("_complete").drop("_complete"), report
