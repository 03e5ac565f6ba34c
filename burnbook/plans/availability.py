"""Declared unit availability from monthly sheets and week-ahead drops, stored as long cells.

Every cell of every availability workbook and CSV file is landed as text in
``availability_cells(source_file, sheet, row_no, col_no, name, value, modified_at)``; row 0 holds
the headers. Because headers drift (case, spacing, order, extra columns) the sheets are decoded
by header, never by position:

* headers are trimmed, lower-cased and white space collapsed; the first column whose header
  without spaces is ``datetime`` holds the stamp, and columns whose header contains
  ``high effective limit`` are units;
* each data cell gets its role from its column's header (a join to the small header table);
* each data row gets its stamp from its time cell (a window over the row's cells, one shuffle);
* stamps are ISO text, ``M/d/yyyy H:mm`` text or spreadsheet serial days; rows whose stamp does
  not parse are dropped; values are lenient numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnbook import config
from burnbook.functions.expressions import from_serial_date, normalize_header, parse_timestamp, to_number
from burnbook.operators.joins import broadcast_if_small
from burnbook.operators.matching import longest_prefix_code
from burnbook.session import materialize_small
from burnbook.sources.warehouse import between_stamps

def sheet_key() -> Column:
    """The sheet name with CSV files (no sheet) as the empty name, usable as a join key."""
    return F.coalesce(F.col("sheet"), F.lit(""))


def file_name(path: str | Column = "source_file") -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"[^/]*$", 0)


def is_lock_file(path: str = "source_file") -> Column:
    return file_name(path).startswith(config.LOCK_FILE_PREFIX)


def in_folder(folder: str, path: str = "source_file") -> Column:
    return F.col(path).startswith(folder)


def is_data_sheet(sheet: str = "sheet") -> Column:
    """A CSV (no sheet) or a workbook sheet whose name contains ``avail``, ignoring case."""
    return F.col(sheet).isNull() | F.lower(F.col(sheet)).contains(config.DATA_SHEET_TOKEN)


def monthly_sheet_cells(cells: DataFrame) -> DataFrame:
    """Cells of the monthly sheets: files under ``availability/``, data sheets only."""
    return cells.filter(in_folder(config.AVAILABILITY_FOLDER) & is_data_sheet())


def parse_sheet_stamp(value: str | Column = "value") -> Column:
    """A time cell as a stamp: ISO text, ``M/d/yyyy H:mm`` text, or serial days to the hour."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(parse_timestamp(v, config.AVAILABILITY_STAMP_FORMATS),
                      from_serial_date(to_number(v)))


def sheet_headers(cells: DataFrame) -> DataFrame:
    """One row per (source_file, sheet, col_no) of a header cell, normalized and classified.

    ``role`` is ``time`` for the first column whose header without spaces is ``datetime``,
    ``unit`` when the header contains ``high effective limit``, else ``other``; ``unit`` is the
    header before that phrase without spaces and dashes, upper-cased.
    """
    heads = (cells.filter(F.col("row_no") == 0)
             .groupBy("source_file", "sheet", "col_no")
             .agg(F.min("value").alias("raw_header")))
    header = normalize_header("raw_header")
    is_time = F.regexp_replace(header, r"\s", "") == F.lit(config.TIME_HEADER)
    first_time = F.min(F.when(is_time, F.col("col_no"))).over(
        Window.partitionBy("source_file", sheet_key()))
    is_unit = header.contains(config.UNIT_HEADER_MARKER)
    unit = F.upper(F.regexp_replace(F.substring_index(header, config.UNIT_HEADER_MARKER, 1), r"[\s-]", ""))
    return heads.select(
        "source_file", "sheet", "col_no", "raw_header", header.alias("header"),
        F.when(is_time & (F.col("col_no") == first_time), F.lit("time"))
         .when(is_unit, F.lit("unit")).otherwise(F.lit("other")).alias("role"),
        F.when(is_unit, unit).alias("unit"))


def unit_sites(units: DataFrame, rules: DataFrame) -> DataFrame:
    """Site of each distinct unit: the longest site code of the rules that starts it."""
    names = units.select("unit").distinct()
    codes = rules.select("site").distinct()
    return names.join(longest_prefix_code(names, "unit", codes, "site"), "unit", "left")


def classified_headers(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Time and unit headers with the unit's site: one row per (file, sheet, column).

    ``sheet_no`` numbers the sheets of all files, ``unit_no`` the unit headers; time headers have neither
    unit nor number. Sites are matched on the
    distinct unit names of the headers, a table that grows with the number of files, not with the
    number of cells.
    """
    heads = materialize_small(sheet_headers(cells).filter(F.col("role") != "other")
                              .withColumn("_sheet", sheet_key()))
    sites = unit_sites(heads.filter(F.col("role") == "unit"), rules)
    numbers = heads.select("source_file", "_sheet").distinct().withColumn("sheet_no", F.monotonically_increasing_id())
    return materialize_small(heads.join(sites, "unit", "left").join(numbers, ["source_file", "_sheet"])
                             .select("source_file", "_sheet", "col_no", "sheet_no", "unit", "site",
                                     F.when(F.col("unit").isNotNull(), F.monotonically_increasing_id()).alias("unit_no")))


def decode_unit_cells(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Unit cells of data rows with their row's stamp: one row per data row and unit column.

    Output: ``source_file, sheet, row_no, datetime, unit, site, value`` (value still text); rows
    whose stamp is missing or does not parse are dropped; repeated cells stay repeated. Each
    cell gets its column's role from the small header table (a join that adaptive execution
    broadcasts by its measured size) and its row's stamp from a window over the row's cells. Sheets and
    units are numbers there, so that no names are shuffled; the header table gives them back afterwards.
    """
    heads = classified_headers(cells, rules)
    places = broadcast_if_small(heads.select("source_file", "_sheet", "col_no", "sheet_no", "unit_no"))
    names = broadcast_if_small(heads.where(F.col("unit_no").isNotNull()).select("unit_no", "source_file", "unit", "site"))
    is_unit = F.col("unit_no").isNotNull()
    data = (cells.filter(F.col("row_no") >= 1)
            .select("source_file", "sheet", sheet_key().alias("_sheet"), "row_no", "col_no", "value")
            .join(places, ["source_file", "_sheet", "col_no"])
            .select("sheet", "sheet_no", "row_no", "unit_no", F.when(is_unit, F.col("value")).alias("value"),
                    F.when(~is_unit, parse_sheet_stamp("value")).alias("_stamp")))
    stamped = data.withColumn("datetime", F.min("_stamp").over(Window.partitionBy("sheet_no", "row_no")))
    return (stamped.filter(is_unit & F.col("datetime").isNotNull()).join(names, "unit_no")
            .select("source_file", "sheet", "row_no", "datetime", "unit", "site", "value"))


def unit_availability(unit_cells: DataFrame, start=None, end=None) -> DataFrame:
    """Decoded unit cells as ``datetime, site, unit, availability_mw, source_file``."""
    rows = between_stamps(unit_cells, "datetime", start, end)
    return rows.select("datetime", "site", "unit", to_number("value").alias("availability_mw"), "source_file")


def unit_availability_hourly(cells: DataFrame, rules: DataFrame, start=None, end=None) -> DataFrame:
    """Hourly availability per unit from the monthly sheets, whatever their header drift."""
    return unit_availability(decode_unit_cells(monthly_sheet_cells(cells), rules), start, end)


def site_totals(units: DataFrame) -> DataFrame:
    """Unit availability summed per site and hour; units without a site are left out.

    NULL values are skipped and an hour whose every value is NULL gives 0.
    """
    return (units.filter(F.col("site").isNotNull())
            .groupBy("datetime", "site")
            .agg(F.coalesce(F.sum("availability_mw"), F.lit(0.0)).alias("availability_mw")))


def site_availability_hourly(cells: DataFrame, rules: DataFrame, start=None, end=None) -> DataFrame:
    return site_totals(unit_availability_hourly(cells, rules, start, end))


def catalog_cells(cells: DataFrame) -> DataFrame:
    """Cells of every sheet worth cataloguing: monthly data sheets and all drop-file sheets."""
    return cells.filter(~is_lock_file() & (
        (in_folder(config.AVAILABILITY_FOLDER) & is_data_sheet()) | in_folder(config.FORECAST_FOLDER)))


def availability_header_catalog(cells: DataFrame) -> DataFrame:
    """Every header of every availability file, normalized and classified by role.

    One row per file and column: the sheets of a workbook count as one.
    """
    return (sheet_headers(catalog_cells(cells).withColumn("sheet", F.lit(None).cast("string")))
            .select("source_file", "col_no", "raw_header", "header", "role"))


def unit_site_assignment(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Site of every unit column seen in any availability file, and in how many files."""
    units = (sheet_headers(catalog_cells(cells)).filter(F.col("role") == "unit")
             .groupBy("unit").agg(F.countDistinct("source_file").alias("files")))
    return units.join(unit_sites(units, rules), "unit", "left").select("unit", "site", "files")


def bad_availability_stamps(cells: DataFrame, after: str = config.FAR_FUTURE) -> DataFrame:
    """Per file, data rows whose stamp is missing or unreadable, and rows stamped after ``after``.

    Files with neither are omitted; a file without a time column counts every row unparsed.
    """
    scoped = cells.filter(~is_lock_file() & is_data_sheet())
    heads = (sheet_headers(scoped).filter(F.col("role") == "time")
             .select("source_file", sheet_key().alias("_sheet"), "col_no", F.lit(True).alias("_time")))
    data = (scoped.filter(F.col("row_no") >= 1)
            .select("source_file", sheet_key().alias("_sheet"), "row_no", "col_no", "value")
            .join(heads, ["source_file", "_sheet", "col_no"], "left"))
    rows = (data.groupBy("source_file", "_sheet", "row_no")
            .agg(F.min(F.when(F.col("_time"), parse_sheet_stamp("value"))).alias("stamp")))
    limit = F.lit(after).cast("timestamp_ntz")
    return (rows.groupBy("source_file")
            .agg(F.count_if(F.col("stamp").isNull()).alias("unparsed_rows"),
                 F.count_if(F.col("stamp") > limit).alias("future_rows"))
            .filter((F.col("unparsed_rows") > 0) | (F.col("future_rows") > 0)))


def drop_folder(path: str = "source_file") -> Column:
    return F.regexp_extract(F.col(path), r"^(" + config.FORECAST_FOLDER + r"[^/]+/)", 1)


def newest_availability_drops(cells: DataFrame) -> DataFrame:
    """The current drop file of each ``forecast/<SITE>/`` folder: newest modification time.

    Ties go to the greater path; lock files (``~$``) are never candidates.
    """
    files = (cells.filter(in_folder(config.FORECAST_FOLDER) & ~is_lock_file())
             .groupBy("source_file").agg(F.max("modified_at").alias("modified_at"))
             .withColumn("folder", drop_folder()).filter(F.col("folder") != ""))
    newest = F.max_by(F.struct("source_file", "modified_at"), F.struct("modified_at", "source_file"))
    return (files.groupBy("folder")
            .agg(newest.alias("_newest"), F.count("*").alias("versions"))
            .select("folder", "_newest.source_file", "_newest.modified_at", "versions"))


def future_unit_availability(cells: DataFrame, rules: DataFrame, start=None, end=None) -> DataFrame:
    """Week-ahead availability per unit and hour, read only from each folder's newest drop."""
    current = newest_availability_drops(cells).select("source_file")
    drop_cells = cells.join(current, "source_file", "left_semi")
    return unit_availability(decode_unit_cells(drop_cells, rules), start, end)


def future_site_availability(cells: DataFrame, rules: DataFrame, start=None, end=None) -> DataFrame:
    """Week-ahead availability per site and hour, from each folder's newest drop."""
    return site_totals(future_unit_availability(cells, rules, start, end))


def unit_outage_periods(sheets: DataFrame, drops: DataFrame, most_mw: float = 1.0) -> DataFrame:
    """Runs of hours in which a unit declares ``most_mw`` or less: start, end, hours out and unit size.

    A drop's value counts where the sheets give none for that hour, and the lowest of several values
    stands. Hours without a value don't end an outage. The window holds one row per hour of a unit. Rows
    are shuffled once, by unit, for the hours and the runs alike.
    """
    known = sheets.withColumn("_sheet", F.lit(True)).unionByName(drops.withColumn("_sheet", F.lit(False)))
    hours = (known.where("availability_mw is not null").select("unit", "site", "datetime", "availability_mw", "_sheet")
             .repartition("unit").groupBy("unit", "datetime")
             .agg(F.max("site").alias("site"), F.coalesce(
                 F.min(F.when(F.col("_sheet"), F.col("availability_mw"))), F.min("availability_mw")).alias("mw")))
    unit = Window.partitionBy("unit")
    out = F.col("mw") <= most_mw
    runs = hours.withColumns({"unit_mw": F.max("mw").over(unit),
                              "_run": F.count_if(~out).over(unit.orderBy("datetime"))})
    return (runs.where(out).groupBy("unit", "_run")
            .agg(F.max("site").alias("site"), F.min("datetime").alias("start_time"),
                 F.timestamp_add("HOUR", F.lit(1), F.max("datetime")).alias("end_time"),
                 F.count("*").alias("out_hours"), F.max("unit_mw").alias("unit_mw"))
            .select("unit", "site", "start_time", "end_time", "out_hours", "unit_mw"))
