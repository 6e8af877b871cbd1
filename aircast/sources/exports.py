"""Archived hourly station exports.

Each landed file is one row ``(path, modified_at, content)``.  The content
is ISO-8859-1, ``;``-separated text: a header naming the station columns
(from the 5th column on; the 4th, unnamed, is the time), nine metadata
lines, one line per hour and a footer line.  Station columns come in a
different order in each file, so every cell is bound to its own file's
header rather than to a column position.  A file never leaves the task
that reads it: decoding, splitting and binding are array expressions on
the file's row, and only the long rows they generate flow onward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.functions.scalars import DECIMAL_PATTERN, parse_export_time, to_number
from aircast.session import spread

METADATA_LINES = 9
FIRST_STATION_COLUMN = 5  # 1-based: formula;unit;averaging;<time>;<stations...>


def _file_fields(path: Column) -> list[Column]:
    file_name = F.regexp_extract(path, r"([^/]*)$", 1)
    return [
        F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract(path, r"archive/([^/]+)/", 1).alias("area_code"),
        F.substring_index(file_name, "_", 1).alias("formula"),
    ]


def _header_stations(header: Column) -> Column:
    cells = F.split(header, ";")
    return F.transform(F.slice(cells, FIRST_STATION_COLUMN, F.greatest(F.size(cells), F.lit(1))),
                       lambda s: F.trim(s))


def export_layout(files: DataFrame, skip_head: int = METADATA_LINES) -> DataFrame:
    """One row per file: path fields, its station list and its hourly lines.

    Empty lines are ignored; the first line is the header, the next
    ``skip_head`` lines are metadata and the last line is the footer.
    """
    text = F.regexp_replace(F.decode(F.col("content"), "ISO-8859-1"), "\r+(\n|\\z)", "$1")
    lines = F.array_remove(F.split(text, "\n"), "")
    first_data = 2 + skip_head
    n_data = F.greatest(F.size(F.col("lines")) - first_data, F.lit(0))
    return (files.select("path", lines.alias("lines"))
            .select("path", *_file_fields(F.col("path")),
                    _header_stations(F.element_at("lines", 1)).alias("stations"),
                    F.slice("lines", first_data, n_data).alias("data_lines")))


def export_headers(files: DataFrame) -> DataFrame:
    """``(path, folder, area_code, formula, stations)`` from each file's first line only."""
    text = F.decode(F.col("content"), "ISO-8859-1")
    header = F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "")
    return files.select("path", *_file_fields(F.col("path")),
                        _header_stations(header).alias("stations"))


def export_lines(files: DataFrame, skip_head: int = METADATA_LINES) -> DataFrame:
    """One row per hourly data line: file fields, station list, time text and cells."""
    layout = export_layout(spread(files), skip_head)
    # explode_outer keeps the optimizer from inferring a "has lines" filter, which
    # would decode and split every file a second time before the exchange.
    lines = (layout.select("path", "area_code", "formula", "stations",
                           F.explode_outer("data_lines").alias("line"))
             .where(F.col("line").isNotNull()))
    # A generator's output is computed once, however often later steps and filters use it.
    split = lines.select("path", "area_code", "formula", "stations",
                         F.explode(F.array(F.split(F.col("line"), ";"))).alias("cells"))
    return split.select("path", "area_code", "formula", "stations",
                        F.trim(F.try_element_at("cells", F.lit(4))).alias("time_text"), "cells")


def _bound() -> Column:
    """Rows of ``station_code`` and ``cell``, each cell taken from its own header position; a missing one is null."""
    cells = F.slice("cells", FIRST_STATION_COLUMN, F.greatest(F.size("stations"), F.lit(0)))
    return F.inline(F.arrays_zip("stations", cells)).alias("station_code", "cell")


def export_cells(files: DataFrame, skip_head: int = METADATA_LINES) -> DataFrame:
    """One row per data line and station column: raw ``time_text`` and ``cell`` text."""
    return export_lines(files, skip_head).select("path", "area_code", "formula", "time_text", _bound())


def archive_hourly_long(files: DataFrame, skip_head: int = METADATA_LINES) -> DataFrame:
    """Hourly archive values in long form, each bound to its own file's header.

    Columns: path, area_code, formula, station_code, measured_at
    (timestamp_ntz, wall time as written), value (null for blank or junk).
    The time is parsed once per line, before the line fans out to stations.
    """
    # As above: without a generator, the parse would move behind the fan-out and into filters on the day.
    timed = export_lines(files, skip_head).select(
        "path", "area_code", "formula", "stations", "cells",
        F.explode(F.array(parse_export_time(F.col("time_text")))).alias("measured_at"))
    return (timed.select("path", "area_code", "formula", "measured_at", _bound())
            .select("path", "area_code", "formula", "station_code", "measured_at", to_number("cell").alias("value")))


def cell_coercion_counts(files: DataFrame, skip_head: int = METADATA_LINES) -> DataFrame:
    """Per file: how many cells are numbers, blank, or junk that became null."""
    cells = export_cells(files, skip_head)
    t = F.trim(F.col("cell"))
    blank = F.col("cell").isNull() | (t == "")
    numeric = t.rlike(DECIMAL_PATTERN) & t.try_cast("double").isNotNull()
    return (cells.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.count_if(numeric).alias("n_numeric"),
                 F.count_if(blank).alias("n_blank"),
                 F.count_if(~blank & ~numeric).alias("n_junk")))


def export_time_texts(files: DataFrame, skip_head: int = METADATA_LINES) -> DataFrame:
    """Every distinct time text of the data lines with its parsed wall-clock time."""
    texts = (export_lines(files, skip_head).select("time_text")
             .where(F.col("time_text").isNotNull()).distinct())
    return texts.select("time_text", parse_export_time(F.col("time_text")).alias("measured_at"))


def station_drift(files: DataFrame) -> DataFrame:
    """Stations that other files of the same exporter folder and formula carry but a file lacks.

    Relational: expected (folder, formula, station) triples are joined to the
    files of that folder and formula, then the stations each file has are
    anti-joined away.  Output: path, formula, missing_station.
    """
    headers = export_headers(spread(files))
    present = headers.select("path", "folder", "formula",
                             F.explode("stations").alias("station"))
    expected = present.select("folder", "formula", "station").distinct()
    candidates = headers.select("path", "folder", "formula").join(expected, ["folder", "formula"])
    missing = candidates.join(present.select("path", "station"), ["path", "station"], "left_anti")
    return missing.select("path", "formula", F.col("station").alias("missing_station"))


def select_periods(files: DataFrame, formula: str, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Export files of one formula whose ``yyyymm`` period lies in ``[start, end]``.

    The period is read from the file name, so the filter runs before any
    content is decoded; yearly and monthly files both match on their digits.
    """
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    period = F.regexp_extract(name, r"_([0-9]{4,6})", 1)
    out = files.where(F.substring_index(name, "_", 1) == formula)
    if start is not None:
        out = out.where(F.rpad(period, 6, "12") >= start)
    if end is not None:
        out = out.where(F.rpad(period, 6, "01") <= end)
    return out
