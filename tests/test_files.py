"""File ingest: workbooks and CSV sheets to long cells, and CSV sets with drifting headers."""

from __future__ import annotations

import datetime as dt
import zipfile

from burnbook.plans import availability
from burnbook.sources import files

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    return chr(65 + i)


def _write_xlsx(path, sheets):
    """A minimal workbook; string cells go to the shared-string table, numbers stay numbers."""
    shared, sheet_xml = [], []
    for _, rows in sheets:
        cells = []
        for r, row in enumerate(rows):
            parts = []
            for c, v in enumerate(row):
                ref = f"{_col(c)}{r + 1}"
                if v is None:
                    continue
                if isinstance(v, (int, float)):
                    parts.append(f'<c r="{ref}"><v>{v}</v></c>')
                else:
                    shared.append(v)
                    parts.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            cells.append(f'<row r="{r + 1}">{"".join(parts)}</row>')
        sheet_xml.append(f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(cells)}</sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">' + "".join(
            f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def test_workbooks_and_csv_files_land_as_cells_and_decode(spark, tmp_path):
    # Made-up availability files: one workbook with a notes sheet and serial stamps, one CSV.
    root = tmp_path / "landing"
    (root / "availability" / "AB").mkdir(parents=True)
    _write_xlsx(root / "availability" / "AB" / "AB_2024_02.xlsx", [
        ("Avail Summary", [["DateTime", "AB2 - High Effective Limit", "ab1 - high effective limit"],
                           [45323.041666666664, 21, "n/a"]]),
        ("Notes", [["Prepared by desk"]])])
    (root / "availability" / "AB" / "AB_2024_01.csv").write_text(
        "DateTime,AB1 - High Effective Limit,AB2 - High Effective Limit\n1/1/2024 0:00,10,\n")
    cells = files.read_sheet_cells(spark, str(root))
    got = {(r.source_file, r.sheet, r.row_no, r.col_no): (r.name, r.value) for r in cells.collect()}
    assert got[("availability/AB/AB_2024_02.xlsx", "Avail Summary", 1, 1)] == ("AB2 - High Effective Limit", "21")
    assert got[("availability/AB/AB_2024_01.csv", None, 1, 2)] == ("AB2 - High Effective Limit", None)
    assert ("availability/AB/AB_2024_02.xlsx", "Notes", 0, 0) in got
    rules = spark.createDataFrame([(1, "AB", "AB")], "rule_no bigint, pattern string, site string")
    rows = sorted((r.datetime, r.unit, r.availability_mw) for r in availability.unit_availability_hourly(cells, rules).collect())
    assert rows == [(dt.datetime(2024, 1, 1), "AB1", 10.0), (dt.datetime(2024, 1, 1), "AB2", None),
                    (dt.datetime(2024, 2, 1, 1), "AB1", None), (dt.datetime(2024, 2, 1, 1), "AB2", 21.0)]


def test_a_large_workbook_is_read_in_little_memory(tmp_path):
    import tracemalloc

    # 300,000 made-up cells, half of them shared texts; as Python strings alone they take 20 MB.
    rows = [[f"text {r} {c}" if c % 2 else r * c for c in range(20)] for r in range(15_000)]
    _write_xlsx(tmp_path / "large.xlsx", [("Availability", rows)])
    last, n = rows[-1], 0
    del rows
    tracemalloc.start()
    with open(tmp_path / "large.xlsx", "rb") as file:
        for sheet, row_no, cells in files.workbook_rows(file):
            n += len(cells)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (sheet, row_no, n) == ("Availability", 14_999, 300_000)
    assert list(cells.values()) == [str(v) for v in last]
    assert peak < 6_000_000


def test_csv_set_binds_values_by_name(spark, tmp_path):
    (tmp_path / "one.csv").write_text("t,a,b\n1,10,20\n")
    (tmp_path / "two.csv").write_text("t,b,a\n2,21,11\n")
    (tmp_path / "three.csv").write_text("T, A ,c\n3,12,x\n")
    df = files.read_csv_set(spark, [str(tmp_path / n) for n in ("one.csv", "two.csv", "three.csv")])
    got = sorted((r.t, r.a, r.b, r.c) for r in df.collect())
    assert got == [("1", "10", "20", None), ("2", "11", "21", None), ("3", "12", None, "x")]


def test_latest_drop_reads_only_the_newest_file_of_each_folder(spark, tmp_path):
    import os

    # Made-up week-ahead drops: two versions for one site, one for another, and a lock file.
    root = tmp_path / "forecast"
    for site in ("AB", "CD"):
        (root / site).mkdir(parents=True)
    sheet = [("Availability", [["DateTime", "AB1 - High Effective Limit"], ["2025-01-01 00:00:00", 5]])]
    for name, when in (("AB/avail_20250101_0800.xlsx", 100), ("AB/avail_20250101_1200.xlsx", 200),
                       ("AB/~$avail_20250101_1300.xlsx", 300), ("CD/avail_20250101_0900.xlsx", 150)):
        _write_xlsx(root / name, sheet)
        os.utime(root / name, (when, when))
    got = {r.source_file for r in files.read_latest_drop(spark, str(root)).collect()}
    assert got == {"AB/avail_20250101_1200.xlsx", "CD/avail_20250101_0900.xlsx"}
    one = {r.source_file for r in files.read_latest_drop(spark, str(root), path=str(root / "AB/avail_20250101_0800.xlsx")).collect()}
    assert one == {"AB/avail_20250101_0800.xlsx"}


def test_series_json_files_parse_like_landed_payloads(spark, tmp_path):
    from burnbook.plans import market

    # A made-up vendor response: two hourly records, keys padded as in refetched months.
    (tmp_path / "fc.json").write_text(
        '[{"DATETIME": "1/2/2025 1:00:00", " ERCOT (LOAD_FORECAST) ": "100", "ERCOT (WINDFCST_HOURLY)": "7"},'
        ' {"DATETIME": "1/2/2025 2:00:00", "ERCOT (LOAD_FORECAST)": "N/A", "ERCOT (WINDFCST_HOURLY)": "8"}]')
    payloads = files.read_series_json(spark, str(tmp_path / "fc.json"), "forecast")
    assert payloads.columns == list(files.PAYLOAD_COLUMNS)
    rows = {r.datetime: r for r in market.market_forecast_hourly(payloads).collect()}
    assert rows[dt.datetime(2025, 1, 2, 0)].load_forecast == 100.0
    assert rows[dt.datetime(2025, 1, 2, 1)].load_forecast is None
    assert rows[dt.datetime(2025, 1, 2, 1)].wind_forecast == 8.0
