"""Reference SQL for the deterministic jobs, in DuckDB's dialect.

Each constant states independently, as plain set-based SQL over the landed tables (registered
as views under their own names), what one job returns. The test suite runs both and compares
the results; the SQL is never executed by the engine itself. Shared steps are common table
expressions assembled from the fragments below.
"""

from __future__ import annotations

HE = ", ".join(f"he{n:02d}" for n in range(1, 25))
HE_SUMS = ", ".join(f"sum(he{n}) AS he{n:02d}" for n in range(1, 25))
HE_RENAMED = ", ".join(f"he{n} AS he{n:02d}" for n in range(1, 25))

# Trimmed text as a double; junk and NaN as NULL.
def _num(expr: str) -> str:
    return (f"CASE WHEN isnan(try_cast(trim({expr}) AS DOUBLE)) THEN NULL "
            f"ELSE try_cast(trim({expr}) AS DOUBLE) END")


def _sheet_stamp(expr: str) -> str:
    serial = _num(expr)
    return (f"coalesce(try_strptime({expr}, '%Y-%m-%d %H:%M:%S'), try_strptime({expr}, '%m/%d/%Y %H:%M'), "
            f"CASE WHEN abs({serial}) < 2958466 THEN TIMESTAMP '1899-12-30 00:00:00' "
            f"+ to_hours(CAST(round({serial} * 24) AS BIGINT)) END)")


BURN_LINES_CTE = """
areas AS (
  SELECT upper(trim(marketarea)) AS area, max(site) AS mapped_site, bool_or(excluded) AS area_excluded
  FROM area_sites GROUP BY 1
),
burn_lines AS (
  SELECT q.position, p.trade, upper(trim(p.marketarea)) AS marketarea,
         coalesce(a.mapped_site, upper(trim(p.marketarea))) AS site,
         CAST(q.begtime AS DATE) AS gas_day, q.energy
  FROM position_quantities q
  JOIN trade_positions p ON p.position = q.position
  JOIN gas_trades t ON t.trade = p.trade
  LEFT JOIN areas a ON a.area = upper(trim(p.marketarea))
  WHERE p.strategy = 'Burn' AND t.tradestatus IS NOT NULL AND t.tradestatus <> 'Void'
    AND q.posstatus AND NOT coalesce(a.area_excluded, false)
),
daily_burn AS (
  SELECT gas_day, site, coalesce(sum(energy), 0.0) AS daily_gas_burn_MMBtu
  FROM burn_lines GROUP BY gas_day, site
)"""

BURN_QUANTITY_LINES_SQL = f"WITH {BURN_LINES_CTE} SELECT * FROM burn_lines"
DAILY_SITE_BURN_SQL = f"WITH {BURN_LINES_CTE} SELECT * FROM daily_burn"
DAILY_AREA_BURN_SQL = (f"WITH {BURN_LINES_CTE} SELECT marketarea, gas_day, sum(energy) AS energy "
                       "FROM burn_lines GROUP BY marketarea, gas_day")
LATEST_BURN_DAY_SQL = (f"WITH {BURN_LINES_CTE} SELECT * FROM daily_burn "
                       "WHERE gas_day = (SELECT max(gas_day) FROM daily_burn)")
AREA_SITE_ASSIGNMENT_SQL = f"""
WITH {BURN_LINES_CTE},
traded AS (SELECT DISTINCT upper(trim(marketarea)) AS marketarea FROM trade_positions)
SELECT t.marketarea, coalesce(a.mapped_site, t.marketarea) AS site, coalesce(a.area_excluded, false) AS excluded
FROM traded t LEFT JOIN areas a ON a.area = t.marketarea
"""

SERIES_SITES_CTE = """
series AS (SELECT DISTINCT loadshape FROM loadshape_profile),
series_match AS (
  SELECT s.loadshape, min(r.rule_no) AS rule_no
  FROM series s JOIN series_rules r ON contains(upper(s.loadshape), upper(r.pattern))
  GROUP BY s.loadshape
),
series_sites AS (
  SELECT s.loadshape, m.rule_no, coalesce(r.site, 'N/A') AS site
  FROM series s LEFT JOIN series_match m USING (loadshape) LEFT JOIN series_rules r ON r.rule_no = m.rule_no
)"""

GENERATION_CTE = f"""
{SERIES_SITES_CTE},
meter_rows AS (
  SELECT begtime, loadshape, {HE_SUMS} FROM loadshape_profile
  WHERE ends_with(loadshape, '- Net Generation-5m') GROUP BY begtime, loadshape
  UNION ALL
  SELECT DISTINCT begtime, loadshape, {HE_RENAMED} FROM loadshape_profile
  WHERE NOT ends_with(loadshape, '- Net Generation-5m')
),
unit_hours AS (
  SELECT m.begtime + to_hours(CAST(t.n AS INTEGER)) AS datetime,
         CAST(m.begtime + to_hours(CAST(t.n AS INTEGER)) - INTERVAL 10 HOUR AS DATE) AS gas_day,
         'he' || lpad(CAST(t.n AS VARCHAR), 2, '0') AS hour,
         s.site, m.loadshape, [{HE}][t.n] AS hourly_mw
  FROM meter_rows m JOIN series_sites s USING (loadshape), range(1, 25) AS t(n)
),
site_hours AS (
  SELECT datetime, CAST(datetime - INTERVAL 10 HOUR AS DATE) AS gas_day,
         CASE WHEN hour(datetime) = 0 THEN 'he24' ELSE 'he' || lpad(CAST(hour(datetime) AS VARCHAR), 2, '0') END AS hour,
         site, coalesce(sum(hourly_mw), 0.0) AS hourly_site_gen_mw
  FROM unit_hours GROUP BY datetime, site
),
site_days AS (
  SELECT gas_day, site, coalesce(sum(hourly_mw), 0.0) AS daily_site_gen_mw
  FROM unit_hours GROUP BY gas_day, site
)"""

SERIES_SITE_ASSIGNMENT_SQL = f"WITH {SERIES_SITES_CTE} SELECT * FROM series_sites"
SUBHOURLY_ROLLUP_SQL = (f"SELECT begtime, loadshape, {HE_SUMS} FROM loadshape_profile "
                        "WHERE ends_with(loadshape, '- Net Generation-5m') GROUP BY begtime, loadshape")
UNIT_GENERATION_HOURLY_SQL = f"WITH {GENERATION_CTE} SELECT * FROM unit_hours"
SITE_GENERATION_HOURLY_SQL = f"WITH {GENERATION_CTE} SELECT * FROM site_hours"
SITE_GENERATION_DAILY_SQL = f"WITH {GENERATION_CTE} SELECT * FROM site_days"
SPIKE_REPAIRED_GENERATION_SQL = f"""
WITH {GENERATION_CTE}
SELECT datetime, gas_day, hour, site, loadshape, hourly_mw AS raw_mw,
       last_value(CASE WHEN hourly_mw <= 400 THEN hourly_mw END IGNORE NULLS) OVER (
         PARTITION BY loadshape ORDER BY datetime, hourly_mw ASC NULLS FIRST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hourly_mw
FROM unit_hours
"""


def _decoded_cells_cte(prefix: str, scope: str) -> str:
    """Header classification and stamped unit cells of the cells matching ``scope``."""
    return f"""
{prefix}_cells AS (SELECT * FROM availability_cells WHERE {scope}),
{prefix}_heads0 AS (
  SELECT source_file, sheet, col_no, min(value) AS raw_header,
         lower(regexp_replace(trim(min(value)), '\\s+', ' ', 'g')) AS header
  FROM {prefix}_cells WHERE row_no = 0 GROUP BY source_file, sheet, col_no
),
{prefix}_heads AS (
  SELECT source_file, sheet, col_no, raw_header, header,
    CASE WHEN regexp_replace(header, '\\s', '', 'g') = 'datetime'
              AND col_no = min(CASE WHEN regexp_replace(header, '\\s', '', 'g') = 'datetime' THEN col_no END)
                           OVER (PARTITION BY source_file, coalesce(sheet, '')) THEN 'time'
         WHEN contains(header, 'high effective limit') THEN 'unit' ELSE 'other' END AS role,
    CASE WHEN contains(header, 'high effective limit')
         THEN upper(regexp_replace(split_part(header, 'high effective limit', 1), '[\\s-]', '', 'g')) END AS unit
  FROM {prefix}_heads0
),
{prefix}_data AS (
  SELECT c.source_file, c.sheet, c.row_no, c.value, h.role, h.unit,
         min(CASE WHEN h.role = 'time' THEN {_sheet_stamp('c.value')} END)
           OVER (PARTITION BY c.source_file, coalesce(c.sheet, ''), c.row_no) AS datetime
  FROM {prefix}_cells c JOIN {prefix}_heads h
    ON h.source_file = c.source_file AND coalesce(h.sheet, '') = coalesce(c.sheet, '') AND h.col_no = c.col_no
  WHERE c.row_no >= 1 AND h.role <> 'other'
),
{prefix}_units AS (
  SELECT source_file, sheet, row_no, datetime, unit, value FROM {prefix}_data
  WHERE role = 'unit' AND datetime IS NOT NULL
),
{prefix}_unit_sites AS (
  SELECT u.unit, arg_max(r.site, length(r.site)) AS site
  FROM (SELECT DISTINCT unit FROM {prefix}_units) u
  JOIN (SELECT DISTINCT site FROM series_rules) r ON starts_with(u.unit, upper(r.site))
  GROUP BY u.unit
),
{prefix}_unit_rows AS (
  SELECT u.datetime, s.site, u.unit, {_num('u.value')} AS availability_mw, u.source_file
  FROM {prefix}_units u LEFT JOIN {prefix}_unit_sites s USING (unit)
),
{prefix}_site_rows AS (
  SELECT datetime, site, coalesce(sum(availability_mw), 0.0) AS availability_mw
  FROM {prefix}_unit_rows WHERE site IS NOT NULL GROUP BY datetime, site
)"""


MONTHLY_SCOPE = "starts_with(source_file, 'availability/') AND (sheet IS NULL OR contains(lower(sheet), 'avail'))"
NOT_LOCK = "NOT starts_with(regexp_extract(source_file, '[^/]*$', 0), '~$')"
DROP_FILES_CTE = f"""
drop_files AS (
  SELECT source_file, max(modified_at) AS modified_at,
         regexp_extract(source_file, '^(forecast/[^/]+/)', 1) AS folder
  FROM availability_cells WHERE starts_with(source_file, 'forecast/') AND {NOT_LOCK}
  GROUP BY source_file
),
newest_drops AS (
  SELECT folder, arg_max(source_file, (modified_at, source_file)) AS source_file,
         max(modified_at) AS modified_at, count(*) AS versions
  FROM drop_files WHERE folder <> '' GROUP BY folder
)"""
MONTHLY_AVAILABILITY_CTE = _decoded_cells_cte("monthly", MONTHLY_SCOPE)
FUTURE_AVAILABILITY_CTE = DROP_FILES_CTE + "," + _decoded_cells_cte(
    "future", "source_file IN (SELECT source_file FROM newest_drops)")

UNIT_AVAILABILITY_HOURLY_SQL = f"WITH {MONTHLY_AVAILABILITY_CTE} SELECT * FROM monthly_unit_rows"
SITE_AVAILABILITY_HOURLY_SQL = f"WITH {MONTHLY_AVAILABILITY_CTE} SELECT * FROM monthly_site_rows"
NEWEST_AVAILABILITY_DROPS_SQL = f"WITH {DROP_FILES_CTE} SELECT * FROM newest_drops"
FUTURE_SITE_AVAILABILITY_SQL = f"WITH {FUTURE_AVAILABILITY_CTE} SELECT * FROM future_site_rows"

CATALOG_SCOPE = (f"{NOT_LOCK} AND ((starts_with(source_file, 'availability/') AND (sheet IS NULL OR "
                 "contains(lower(sheet), 'avail'))) OR starts_with(source_file, 'forecast/'))")
AVAILABILITY_HEADER_CATALOG_SQL = f"""
WITH heads AS (
  SELECT source_file, col_no, min(value) AS raw_header,
         lower(regexp_replace(trim(min(value)), '\\s+', ' ', 'g')) AS header
  FROM availability_cells WHERE row_no = 0 AND ({CATALOG_SCOPE}) GROUP BY source_file, col_no
),
times AS (
  SELECT source_file, min(col_no) AS col_no FROM heads
  WHERE regexp_replace(header, '\\s', '', 'g') = 'datetime' GROUP BY source_file
)
SELECT h.source_file, h.col_no, h.raw_header, h.header,
       CASE WHEN t.col_no IS NOT NULL THEN 'time'
            WHEN contains(h.header, 'high effective limit') THEN 'unit' ELSE 'other' END AS role
FROM heads h LEFT JOIN times t ON t.source_file = h.source_file AND t.col_no = h.col_no
"""
UNIT_SITE_ASSIGNMENT_SQL = f"""
WITH {_decoded_cells_cte('catalog', CATALOG_SCOPE)},
units AS (SELECT unit, count(DISTINCT source_file) AS files FROM catalog_heads WHERE role = 'unit' GROUP BY unit),
sites AS (
  SELECT u.unit, arg_max(r.site, length(r.site)) AS site
  FROM units u JOIN (SELECT DISTINCT site FROM series_rules) r ON starts_with(u.unit, upper(r.site))
  GROUP BY u.unit
)
SELECT u.unit, s.site, u.files FROM units u LEFT JOIN sites s USING (unit)
"""
BAD_AVAILABILITY_STAMPS_SQL = f"""
WITH {_decoded_cells_cte('scan', NOT_LOCK + " AND (sheet IS NULL OR contains(lower(sheet), 'avail'))")},
rows AS (
  SELECT c.source_file, coalesce(c.sheet, '') AS sheet, c.row_no,
         min(CASE WHEN h.role = 'time' THEN {_sheet_stamp('c.value')} END) AS stamp
  FROM scan_cells c LEFT JOIN scan_heads h
    ON h.source_file = c.source_file AND coalesce(h.sheet, '') = coalesce(c.sheet, '') AND h.col_no = c.col_no
  WHERE c.row_no >= 1
  GROUP BY 1, 2, 3
)
SELECT source_file, count(*) FILTER (WHERE stamp IS NULL) AS unparsed_rows,
       count(*) FILTER (WHERE stamp > TIMESTAMP '2030-01-01 00:00:00') AS future_rows
FROM rows GROUP BY source_file
HAVING count(*) FILTER (WHERE stamp IS NULL) > 0 OR count(*) FILTER (WHERE stamp > TIMESTAMP '2030-01-01 00:00:00') > 0
"""


def _feed_cte(feed: str) -> str:
    return f"""
{feed}_recs AS (
  SELECT p.payload_id, p.feed, p.fetched_at, CAST(j.key AS INTEGER) AS record_no, j.value AS rec
  FROM market_payloads p, json_each(p.body) j WHERE p.feed = '{feed}'
),
{feed}_stamps AS (
  SELECT r.payload_id, r.record_no, min(json_extract_string(e.value, '$')) AS stamp
  FROM {feed}_recs r, json_each(r.rec) e WHERE trim(e.key) = 'DATETIME' GROUP BY 1, 2
),
{feed}_vals AS (
  SELECT payload_id, record_no, regexp_extract(series_key, '\\(([^()]*)\\)[^(]*$', 1) AS series, {_num('value')} AS x
  FROM (SELECT r.payload_id, r.record_no, trim(e.key) AS series_key, max(json_extract_string(e.value, '$')) AS value
        FROM {feed}_recs r, json_each(r.rec) e WHERE trim(e.key) <> 'DATETIME' GROUP BY 1, 2, 3)
),
{feed}_base AS (
  SELECT r.payload_id, r.record_no, r.fetched_at, try_strptime(s.stamp, '%m/%d/%Y %H:%M:%S') - INTERVAL 1 HOUR AS datetime
  FROM {feed}_recs r LEFT JOIN {feed}_stamps s USING (payload_id, record_no)
)"""


FEED_RECORDS_CTE = """
feed_recs AS (
  SELECT p.payload_id, p.feed, p.fetched_at, CAST(j.key AS INTEGER) AS record_no, j.value AS rec
  FROM market_payloads p, json_each(p.body) j
),
feed_stamps AS (
  SELECT r.payload_id, r.record_no, min(json_extract_string(e.value, '$')) AS stamp
  FROM feed_recs r, json_each(r.rec) e WHERE trim(e.key) = 'DATETIME' GROUP BY 1, 2
),
feed_entries AS (
  SELECT r.payload_id, r.feed, r.fetched_at, r.record_no, s.stamp, trim(e.key) AS series_key,
         max(json_extract_string(e.value, '$')) AS value
  FROM feed_recs r LEFT JOIN feed_stamps s USING (payload_id, record_no), json_each(r.rec) e
  WHERE trim(e.key) <> 'DATETIME'
  GROUP BY 1, 2, 3, 4, 5, 6
)"""
MARKET_FEED_RECORDS_SQL = f"WITH {FEED_RECORDS_CTE} SELECT * FROM feed_entries"

FORECAST_CTE = _feed_cte("forecast") + """,
forecast_rows AS (
  SELECT b.payload_id, b.record_no, b.datetime,
    max(v.x) FILTER (WHERE v.series = 'LOAD_FORECAST') AS load_forecast,
    max(v.x) FILTER (WHERE v.series = 'NET_LOAD_FORECAST_CURRENT') AS net_load_forecast,
    coalesce(sum(v.x) FILTER (WHERE v.series = 'WINDFCST_HOURLY'), 0.0) AS wind_forecast,
    avg(v.x) FILTER (WHERE v.series = 'WSI_FC15_FEEL') AS temperature_forecast,
    avg(v.x) FILTER (WHERE v.series = 'WSI_FC15_WIND') AS wind_speed_forecast,
    max(v.x) FILTER (WHERE v.series = 'NG_CAPACITY_OFFLINE') + max(v.x) FILTER (WHERE v.series = 'COAL_CAPACITY_OFFLINE') AS total_offline_forecast,
    max(v.x) FILTER (WHERE v.series = 'NG_CAPACITY_OFFLINE') AS offline_ng_forecast,
    max(v.x) FILTER (WHERE v.series = 'COAL_CAPACITY_OFFLINE') AS offline_coal_forecast,
    max(b.fetched_at) AS fetched_at
  FROM forecast_base b LEFT JOIN forecast_vals v USING (payload_id, record_no)
  GROUP BY b.payload_id, b.record_no, b.datetime
),
forecast_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY datetime ORDER BY fetched_at DESC, payload_id DESC, record_no DESC) AS rn
    FROM forecast_rows WHERE datetime IS NOT NULL) WHERE rn = 1
)"""
ACTUAL_CTE = _feed_cte("actual") + """,
actual_rows AS (
  SELECT b.payload_id, b.record_no, b.datetime,
    max(v.x) FILTER (WHERE v.series = 'BIDCLOSE_LOAD_FORECAST') AS load_actual,
    max(v.x) FILTER (WHERE v.series = 'NET_LOAD_FORECAST_BID_CLOSE') AS net_load_actual,
    CASE WHEN coalesce(sum(v.x) FILTER (WHERE v.series = 'WINDGEN_HOURLY'), 0) <> 0
         THEN sum(v.x) FILTER (WHERE v.series = 'WINDGEN_HOURLY') END AS wind_actual,
    CASE WHEN coalesce(sum(v.x) FILTER (WHERE v.series = 'WSI_TRADER_FEELS_TEMP'), 0) <> 0
         THEN avg(v.x) FILTER (WHERE v.series = 'WSI_TRADER_FEELS_TEMP') END AS temperature_actual,
    avg(v.x) FILTER (WHERE v.series = 'WSI_TRADER_WIND') AS wind_speed_actual,
    max(v.x) FILTER (WHERE v.series = 'NG_CAPACITY_OFFLINE') + max(v.x) FILTER (WHERE v.series = 'COAL_CAPACITY_OFFLINE') AS total_outages,
    max(b.fetched_at) AS fetched_at
  FROM actual_base b LEFT JOIN actual_vals v USING (payload_id, record_no)
  WHERE b.datetime IS NOT NULL
  GROUP BY b.payload_id, b.record_no, b.datetime
),
actual_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY datetime ORDER BY fetched_at DESC, payload_id DESC, record_no DESC) AS rn
    FROM actual_rows) WHERE rn = 1
)"""
MARKET_FORECAST_HOURLY_SQL = f"WITH {FORECAST_CTE} SELECT * EXCLUDE (fetched_at) FROM forecast_rows"
MARKET_ACTUAL_HOURLY_SQL = f"WITH {ACTUAL_CTE} SELECT * EXCLUDE (fetched_at) FROM actual_rows"

FEED_HOURS_CTE = f"""{FORECAST_CTE},{ACTUAL_CTE},
feed_hours AS (
  SELECT 'forecast' AS feed, datetime, payload_id, record_no, fetched_at FROM forecast_rows WHERE datetime IS NOT NULL
  UNION ALL
  SELECT 'actual' AS feed, datetime, payload_id, record_no, fetched_at FROM actual_rows
)"""
FEED_HOURLY_LATEST_SQL = f"""
WITH {FEED_HOURS_CTE}
SELECT feed, datetime, payload_id, record_no, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY feed, datetime) AS copies,
         row_number() OVER (PARTITION BY feed, datetime ORDER BY fetched_at DESC, payload_id DESC, record_no DESC) AS rn
  FROM feed_hours) WHERE rn = 1
"""
DUPLICATE_FEED_HOURS_SQL = f"""
WITH {FEED_HOURS_CTE}
SELECT feed, datetime, payload_id, record_no, copies, rn = 1 AS is_last FROM (
  SELECT *, count(*) OVER (PARTITION BY feed, datetime) AS copies,
         row_number() OVER (PARTITION BY feed, datetime ORDER BY fetched_at DESC, payload_id DESC, record_no DESC) AS rn
  FROM feed_hours) WHERE copies > 1
"""
FEED_SCHEMA_DRIFT_SQL = f"""
WITH {FEED_RECORDS_CTE}
SELECT e.feed, p.period_start, e.series_key, count(DISTINCT e.payload_id) AS payloads, count(*) AS records,
       count(*) FILTER (WHERE e.value IS NULL OR trim(e.value) = '') AS empty_values
FROM feed_entries e JOIN market_payloads p USING (payload_id)
GROUP BY 1, 2, 3
"""

HISTORY_CTE = f"""{BURN_LINES_CTE},{GENERATION_CTE},{MONTHLY_AVAILABILITY_CTE},{FORECAST_CTE},{ACTUAL_CTE},
allocated AS (
  SELECT h.site, h.datetime, h.gas_day, h.hourly_site_gen_mw, d.daily_site_gen_mw, b.daily_gas_burn_MMBtu,
         CASE WHEN d.daily_site_gen_mw = 0 THEN NULL
              ELSE b.daily_gas_burn_MMBtu * h.hourly_site_gen_mw / d.daily_site_gen_mw END AS hourly_gas_burn_MMBtu
  FROM site_hours h
  LEFT JOIN site_days d ON d.site = h.site AND d.gas_day = h.gas_day
  LEFT JOIN daily_burn b ON b.site = h.site AND b.gas_day = h.gas_day
),
history AS (
  SELECT a.datetime, a.site, CAST(year(a.datetime) AS INTEGER) AS year, CAST(month(a.datetime) AS INTEGER) AS month,
         CAST(day(a.datetime) AS INTEGER) AS day, CAST(hour(a.datetime) AS INTEGER) AS hour,
         'HE' || CAST(hour(a.datetime) + 1 AS VARCHAR) AS hour_end,
         CAST(isodow(a.datetime) - 1 AS INTEGER) AS day_of_week, a.gas_day,
         a.hourly_gas_burn_MMBtu, a.daily_gas_burn_MMBtu, a.hourly_site_gen_mw, a.daily_site_gen_mw,
         av.availability_mw,
         f.load_forecast, f.net_load_forecast, f.wind_forecast, f.temperature_forecast, f.wind_speed_forecast,
         f.total_offline_forecast, f.offline_ng_forecast, f.offline_coal_forecast,
         x.load_actual, x.net_load_actual, x.wind_actual, x.temperature_actual, x.wind_speed_actual, x.total_outages
  FROM allocated a
  LEFT JOIN monthly_site_rows av ON av.site = a.site AND av.datetime = a.datetime
  LEFT JOIN forecast_latest f ON f.datetime = a.datetime
  LEFT JOIN actual_latest x ON x.datetime = a.datetime
)"""
SITE_HISTORY_HOURLY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"
HOURLY_BURN_ALLOCATION_SQL = (f"WITH {HISTORY_CTE} SELECT site, datetime, gas_day, hourly_site_gen_mw, "
                              "daily_gas_burn_MMBtu, hourly_gas_burn_MMBtu FROM allocated")


def _history(select: str, extra_cte: str = "") -> str:
    return f"WITH {HISTORY_CTE}{extra_cte} {select}"


GENERATION_DAYS_MISSING_BURN_SQL = _history("""
SELECT site, gas_day, count(*) AS hours, coalesce(sum(hourly_site_gen_mw), 0.0) AS gen_mw
FROM site_hours h WHERE NOT EXISTS (SELECT 1 FROM daily_burn b WHERE b.site = h.site AND b.gas_day = h.gas_day)
GROUP BY site, gas_day""")

HISTORY_JOIN_COVERAGE_SQL = _history("""
SELECT site, side, total_rows, matched_rows, matched_rows / total_rows AS matched_share FROM (
  SELECT h.site, count(*) AS total_rows,
         count(*) FILTER (WHERE h.daily_gas_burn_MMBtu IS NOT NULL) AS burn,
         count(*) FILTER (WHERE av.site IS NOT NULL) AS availability,
         count(*) FILTER (WHERE f.datetime IS NOT NULL) AS forecast,
         count(*) FILTER (WHERE x.datetime IS NOT NULL) AS actual
  FROM history h
  LEFT JOIN monthly_site_rows av ON av.site = h.site AND av.datetime = h.datetime
  LEFT JOIN forecast_latest f ON f.datetime = h.datetime
  LEFT JOIN actual_latest x ON x.datetime = h.datetime
  GROUP BY h.site
) UNPIVOT (matched_rows FOR side IN (burn, availability, forecast, actual))""")

GENERATION_CONSERVATION_SQL = _history("""
SELECT s.site, s.stage_no, s.stage, s.total_mw, s.total_mw - coalesce(f.total_mw, 0.0) AS diff
FROM stages s LEFT JOIN stages f ON f.site = s.site AND f.stage_no = 1
WHERE s.site IN (SELECT site FROM history)""", """,
stages AS (
  SELECT site, 1 AS stage_no, 'unit_hourly' AS stage, coalesce(sum(hourly_mw), 0.0) AS total_mw FROM unit_hours GROUP BY site
  UNION ALL SELECT site, 2, 'site_hourly', coalesce(sum(hourly_site_gen_mw), 0.0) FROM site_hours GROUP BY site
  UNION ALL SELECT site, 3, 'site_daily', coalesce(sum(daily_site_gen_mw), 0.0) FROM site_days GROUP BY site
  UNION ALL SELECT site, 4, 'history', coalesce(sum(hourly_site_gen_mw), 0.0) FROM history GROUP BY site
)""")

GENERATION_OVER_AVAILABILITY_SQL = _history("""
SELECT site, datetime, hourly_site_gen_mw, availability_mw, hourly_site_gen_mw - availability_mw AS excess_mw
FROM history WHERE hourly_site_gen_mw > availability_mw""")

GENERATION_OVER_CAPACITY_SQL = f"""
WITH {GENERATION_CTE}
SELECT h.site, h.datetime, h.hourly_site_gen_mw, l.capacity_mw
FROM site_hours h JOIN (SELECT site, min(capacity_mw) AS capacity_mw FROM site_limits GROUP BY site) l USING (site)
WHERE h.hourly_site_gen_mw > l.capacity_mw"""

ZERO_DENOMINATOR_COUNTS_SQL = _history("""
SELECT site,
  count(*) FILTER (WHERE daily_site_gen_mw = 0) AS zero_daily_gen,
  count(*) FILTER (WHERE daily_site_gen_mw = 0 AND daily_gas_burn_MMBtu IS NOT NULL AND daily_gas_burn_MMBtu <> 0) AS burn_without_gen,
  count(*) FILTER (WHERE hourly_site_gen_mw = 0) AS zero_hourly_gen,
  count(*) FILTER (WHERE hourly_site_gen_mw > 0 AND availability_mw = 0) AS gen_without_availability
FROM history GROUP BY site""")

_HISTORY_NAMES = (
    "datetime", "site", "year", "month", "day", "hour", "hour_end", "day_of_week", "gas_day",
    "hourly_gas_burn_MMBtu", "daily_gas_burn_MMBtu", "hourly_site_gen_mw", "daily_site_gen_mw",
    "availability_mw", "load_forecast", "net_load_forecast", "wind_forecast", "temperature_forecast",
    "wind_speed_forecast", "total_offline_forecast", "offline_ng_forecast", "offline_coal_forecast",
    "load_actual", "net_load_actual", "wind_actual", "temperature_actual", "wind_speed_actual",
    "total_outages",
)
HISTORY_COLUMN_PROFILE_SQL = _history(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    "min(datetime) AS first_datetime, max(datetime) AS last_datetime FROM history" for c in _HISTORY_NAMES))

INCOMPLETE_GAS_DAYS_SQL = f"""
WITH {GENERATION_CTE}
SELECT site, gas_day, count(*) AS hours FROM site_hours GROUP BY site, gas_day HAVING count(*) <> 24"""

HEAT_RATE_BAND_OUTLIERS_SQL = _history("""
SELECT site, datetime, hourly_gas_burn_MMBtu, hourly_site_gen_mw, daily_site_gen_mw, gas_per_mw FROM (
  SELECT *, hourly_gas_burn_MMBtu / nullif(hourly_site_gen_mw, 0) AS gas_per_mw FROM history)
WHERE NOT coalesce(gas_per_mw > 5 AND gas_per_mw < 20 AND daily_site_gen_mw > -1, false)""")

DAILY_HEAT_RATE_SQL = f"""
WITH {BURN_LINES_CTE},{GENERATION_CTE}
SELECT d.site, d.gas_day, b.daily_gas_burn_MMBtu, d.daily_site_gen_mw,
       b.daily_gas_burn_MMBtu / nullif(d.daily_site_gen_mw, 0) AS gas_per_mw
FROM site_days d LEFT JOIN daily_burn b USING (site, gas_day)"""

UTILIZATION_PROFILE_SQL = _history("""
SELECT site, hour, avg(hourly_site_gen_mw / nullif(availability_mw, 0)) AS utilization
FROM history GROUP BY site, hour""")

HEAT_RATE_PROFILE_SQL = _history("""
SELECT site, hour, median(hourly_gas_burn_MMBtu / nullif(hourly_site_gen_mw, 0)) AS gas_per_mw
FROM history GROUP BY site, hour""")

BURN_STATISTICS_BY_SITE_SQL = _history("""
SELECT site, count(hourly_gas_burn_MMBtu) AS count, avg(hourly_gas_burn_MMBtu) AS mean,
       stddev_samp(hourly_gas_burn_MMBtu) AS std, min(hourly_gas_burn_MMBtu) AS min,
       quantile_cont(hourly_gas_burn_MMBtu, 0.25) AS p25, quantile_cont(hourly_gas_burn_MMBtu, 0.5) AS p50,
       quantile_cont(hourly_gas_burn_MMBtu, 0.75) AS p75, max(hourly_gas_burn_MMBtu) AS max
FROM history WHERE hourly_gas_burn_MMBtu IS NOT NULL GROUP BY site""")

HISTORY_ROWS_PER_SITE_SQL = _history("""
SELECT site, count(*) AS rows, count(hourly_gas_burn_MMBtu) AS burn_rows FROM history GROUP BY site""")

TOP_BURN_HOURS_SQL = _history("""
SELECT site, rank, datetime, hourly_gas_burn_MMBtu FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY hourly_gas_burn_MMBtu DESC, datetime) AS INTEGER) AS rank
  FROM history WHERE hourly_gas_burn_MMBtu IS NOT NULL) WHERE rank <= 10""")

SITE_DAILY_BURN_VS_ALLOCATED_SQL = _history("""
SELECT site, gas_day, booked, allocated,
       booked IS NOT NULL AND (allocated IS NULL OR abs(allocated - booked) > 1e-6 * abs(booked)) AS mismatch
FROM (SELECT site, gas_day, max(daily_gas_burn_MMBtu) AS booked, sum(hourly_gas_burn_MMBtu) AS allocated
      FROM allocated GROUP BY site, gas_day)""")

LAGS_CTE = """,
lagged AS (
  SELECT *,
    lag(burn0, 1) OVER (PARTITION BY site ORDER BY datetime) AS gas_lag_1,
    lag(burn0, 24) OVER (PARTITION BY site ORDER BY datetime) AS gas_lag_24,
    CASE WHEN count(burn0) OVER (PARTITION BY site ORDER BY datetime ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24
         THEN avg(burn0) OVER (PARTITION BY site ORDER BY datetime ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS gas_roll_24
  FROM (SELECT *, {burn} AS burn0 FROM history)
)"""
HOURLY_BURN_LAGS_SQL = _history(
    "SELECT site, datetime, burn0 AS hourly_gas_burn_MMBtu, gas_lag_1, gas_lag_24, gas_roll_24 FROM lagged",
    LAGS_CTE.format(burn="hourly_gas_burn_MMBtu"))

_TRAINING_CTE = LAGS_CTE.format(burn="nullif(hourly_gas_burn_MMBtu, 0)") + """,
kept AS (
  SELECT * FROM lagged
  WHERE burn0 IS NOT NULL AND gas_lag_1 IS NOT NULL AND gas_lag_24 IS NOT NULL AND gas_roll_24 IS NOT NULL
),
training AS (
  SELECT datetime, site, year, month, day, hour, hour_end, day_of_week, gas_day,
    burn0 AS hourly_gas_burn_MMBtu, daily_gas_burn_MMBtu, hourly_site_gen_mw, daily_site_gen_mw,
    coalesce(availability_mw, median(availability_mw) OVER (PARTITION BY site)) AS availability_mw,
    load_forecast, net_load_forecast, wind_forecast, temperature_forecast, wind_speed_forecast,
    total_offline_forecast, offline_ng_forecast, offline_coal_forecast,
    load_actual, net_load_actual, wind_actual, temperature_actual, wind_speed_actual, total_outages,
    hourly_site_gen_mw / nullif(availability_mw, 0) AS utilization,
    burn0 / nullif(hourly_site_gen_mw, 0) AS gas_per_mw,
    coalesce(load_actual, load_forecast) AS load_final,
    coalesce(wind_actual, wind_forecast) AS wind_final,
    coalesce(temperature_actual, temperature_forecast) AS temperature_final,
    gas_lag_1, gas_lag_24, gas_roll_24, availability_mw IS NULL AS availability_imputed
  FROM kept
)"""
TRAINING_TABLE_SQL = _history("SELECT * FROM training", _TRAINING_CTE)
FRACTION_SPLIT_SQL = _history("""
SELECT site, datetime, CASE WHEN row_number() OVER (PARTITION BY site ORDER BY datetime)
  <= floor(count(*) OVER (PARTITION BY site) * 0.8) THEN 'train' ELSE 'test' END AS split FROM training""", _TRAINING_CTE)
TRAILING_HOLDOUT_SPLIT_SQL = _history("""
SELECT site, datetime, CASE WHEN datetime > (SELECT max(datetime) FROM training) - INTERVAL 365 DAY
  THEN 'holdout' ELSE 'train' END AS split FROM training""", _TRAINING_CTE)

MEDIAN_IMPUTED_AVAILABILITY_SQL = _history("""
SELECT site, datetime, coalesce(availability_mw, median(availability_mw) OVER (PARTITION BY site)) AS availability_mw,
       availability_mw IS NULL AS imputed FROM history""")

DENSE_SITE_HOUR_GRID_SQL = _history("""
SELECT g.site, g.gas_day, g.datetime, h.hourly_gas_burn_MMBtu, h.hourly_site_gen_mw
FROM (SELECT s.site, d.gas_day, CAST(d.gas_day AS TIMESTAMP) + INTERVAL 10 HOUR + to_hours(CAST(t.n AS INTEGER)) AS datetime
      FROM (SELECT DISTINCT site FROM history) s, (SELECT DISTINCT gas_day FROM history) d, range(0, 24) AS t(n)) g
LEFT JOIN history h USING (site, datetime)""")

HORIZON_START_CTE = """,
horizon_start AS (
  SELECT CAST(CAST(max(begtime) + INTERVAL 1 DAY - INTERVAL 9 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 10 HOUR AS start
  FROM loadshape_profile
)"""
HORIZON_GRID_CTE = HORIZON_START_CTE + """,
horizon AS (
  SELECT s.site, hs.start + to_hours(CAST(t.n AS INTEGER)) AS datetime,
         CAST(hs.start + to_hours(CAST(t.n AS INTEGER)) - INTERVAL 10 HOUR AS DATE) AS gas_day
  FROM (SELECT DISTINCT site FROM series_sites) s, horizon_start hs, range(0, 168) AS t(n)
)"""
HORIZON_CTE = HORIZON_GRID_CTE + """,
horizon_filled AS (
  SELECT g.site, g.datetime, g.gas_day,
    coalesce(f.availability_mw,
      last_value(f.availability_mw IGNORE NULLS) OVER (PARTITION BY g.site ORDER BY g.datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(f.availability_mw IGNORE NULLS) OVER (PARTITION BY g.site ORDER BY g.datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS availability_mw,
    f.availability_mw IS NULL AS filled
  FROM horizon g LEFT JOIN future_site_rows f USING (site, datetime)
)"""
_FUTURE_CTE = "," + FUTURE_AVAILABILITY_CTE + HORIZON_CTE
FORECAST_HORIZON_GRID_SQL = f"WITH {SERIES_SITES_CTE}{HORIZON_GRID_CTE} SELECT * FROM horizon"
HORIZON_AVAILABILITY_FILLED_SQL = (f"WITH {SERIES_SITES_CTE},{FUTURE_AVAILABILITY_CTE}{HORIZON_CTE} "
                                   "SELECT site, datetime, availability_mw, filled FROM horizon_filled")
HISTORY_TAIL_SQL = _history("""
SELECT site, rank, datetime, hourly_gas_burn_MMBtu, availability_mw FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY datetime DESC) AS INTEGER) AS rank FROM history
  WHERE datetime < (SELECT start FROM horizon_start)) WHERE rank <= 48""", HORIZON_START_CTE)
FUTURE_FRAME_SQL = _history("""
SELECT g.site, g.datetime, g.gas_day, CAST(hour(g.datetime) AS INTEGER) AS hour,
       CAST(isodow(g.datetime) - 1 AS INTEGER) AS day_of_week, CAST(month(g.datetime) AS INTEGER) AS month,
       g.availability_mw, coalesce(p.utilization, l.utilization) AS utilization,
       coalesce(x.load_actual, f.load_forecast) AS load_final,
       coalesce(x.wind_actual, f.wind_forecast) AS wind_final,
       coalesce(x.temperature_actual, f.temperature_forecast) AS temperature_final
FROM horizon_filled g
LEFT JOIN (SELECT site, hour, avg(hourly_site_gen_mw / nullif(availability_mw, 0)) AS utilization
           FROM history GROUP BY site, hour) p ON p.site = g.site AND p.hour = hour(g.datetime)
LEFT JOIN (SELECT site, arg_max(u, datetime) AS utilization FROM
             (SELECT site, datetime, hourly_site_gen_mw / nullif(availability_mw, 0) AS u FROM history)
           WHERE u IS NOT NULL GROUP BY site) l ON l.site = g.site
LEFT JOIN forecast_latest f ON f.datetime = g.datetime
LEFT JOIN actual_latest x ON x.datetime = g.datetime""", _FUTURE_CTE)
FORECAST_INPUTS_HOURLY_SQL = f"""
WITH {FUTURE_AVAILABILITY_CTE},{FORECAST_CTE}
SELECT a.datetime, a.site, a.availability_mw, f.load_forecast, f.net_load_forecast, f.wind_forecast,
       f.temperature_forecast, f.wind_speed_forecast, f.total_offline_forecast, f.offline_ng_forecast,
       f.offline_coal_forecast, CAST(hour(a.datetime) AS INTEGER) AS hour,
       CAST(isodow(a.datetime) - 1 AS INTEGER) AS day_of_week, CAST(day(a.datetime) AS INTEGER) AS day,
       CAST(month(a.datetime) AS INTEGER) AS month, CAST(year(a.datetime) AS INTEGER) AS year,
       CAST(a.datetime - INTERVAL 10 HOUR AS DATE) AS gas_day, 'HE' || CAST(hour(a.datetime) + 1 AS VARCHAR) AS hour_end
FROM future_site_rows a LEFT JOIN forecast_latest f USING (datetime)"""

SITE_HEAT_RATE_TREND_SQL = f"""
WITH {BURN_LINES_CTE},{GENERATION_CTE},
days AS (
  SELECT d.site, d.gas_day, b.daily_gas_burn_MMBtu, d.daily_site_gen_mw,
         b.daily_gas_burn_MMBtu / nullif(d.daily_site_gen_mw, 0) AS gas_per_mw,
         CAST(d.gas_day - DATE '1970-01-01' AS BIGINT) AS day_no
  FROM site_days d LEFT JOIN daily_burn b USING (site, gas_day)
),
rolled AS (
  SELECT *,
    sum(daily_gas_burn_MMBtu) OVER w AS burn_window,
    sum(CASE WHEN daily_gas_burn_MMBtu IS NOT NULL THEN daily_site_gen_mw END) OVER w AS gen_window,
    count(daily_gas_burn_MMBtu) OVER w AS days_with_burn
  FROM days
  WINDOW w AS (PARTITION BY site ORDER BY day_no RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT site, gas_day, daily_gas_burn_MMBtu, daily_site_gen_mw, gas_per_mw, days_with_burn, burn_window,
       gen_window, burn_window / nullif(gen_window, 0) AS gas_per_mw_window,
       CASE WHEN gen_window <> 0 THEN burn_window / gen_window <= 5 OR burn_window / gen_window >= 20 END AS outside_band
FROM rolled"""

AVAILABILITY_DROP_CHANGES_SQL = "WITH " + _decoded_cells_cte(
    "drops", f"starts_with(source_file, 'forecast/') AND {NOT_LOCK}") + """,
drop_times AS (SELECT source_file, max(modified_at) AS modified_at FROM drops_cells GROUP BY source_file),
drop_sites AS (
  SELECT p.*, t.modified_at FROM (
    SELECT source_file, site, datetime, coalesce(sum(availability_mw), 0.0) AS availability_mw
    FROM drops_unit_rows WHERE site IS NOT NULL GROUP BY source_file, site, datetime) p
  JOIN drop_times t USING (source_file)
)
SELECT site, datetime, row_number() OVER w AS version, source_file, modified_at, availability_mw,
       lag(source_file) OVER w AS previous_file, lag(availability_mw) OVER w AS previous_availability_mw,
       availability_mw - lag(availability_mw) OVER w AS change_mw
FROM drop_sites
WINDOW w AS (PARTITION BY site, datetime ORDER BY modified_at, source_file)"""

_FEED_PAIRS = (("load", "load_forecast", "load_actual"), ("net_load", "net_load_forecast", "net_load_actual"),
               ("wind", "wind_forecast", "wind_actual"), ("temperature", "temperature_forecast", "temperature_actual"),
               ("wind_speed", "wind_speed_forecast", "wind_speed_actual"),
               ("total_offline", "total_offline_forecast", "total_outages"))
FEED_FORECAST_ERROR_SQL = f"""
WITH {FORECAST_CTE},{ACTUAL_CTE},
paired AS (
  SELECT f.datetime, {", ".join(f"f.{fc}, a.{ac}" for _, fc, ac in _FEED_PAIRS)}
  FROM forecast_latest f JOIN actual_latest a USING (datetime)
),
errors AS (
  {" UNION ALL ".join(f"SELECT CAST(date_trunc('month', datetime) AS DATE) AS month, '{m}' AS measure, "
                      f"{fc} - {ac} AS err FROM paired" for m, fc, ac in _FEED_PAIRS)}
)
SELECT month, measure, count(err) AS hours, avg(abs(err)) AS mae, avg(err) AS bias
FROM errors GROUP BY month, measure"""

SPIKE_REPAIR_SUMMARY_SQL = f"""
WITH repaired AS ({SPIKE_REPAIRED_GENERATION_SQL})
SELECT site, loadshape,
       count(*) FILTER (WHERE raw_mw > 400) AS removed_readings,
       coalesce(sum(raw_mw) FILTER (WHERE raw_mw > 400), 0.0) AS removed_mw,
       count(*) FILTER (WHERE (raw_mw IS NULL OR raw_mw > 400) AND hourly_mw IS NOT NULL) AS filled_readings,
       coalesce(sum(hourly_mw) FILTER (WHERE (raw_mw IS NULL OR raw_mw > 400) AND hourly_mw IS NOT NULL), 0.0) AS filled_mw,
       count(*) FILTER (WHERE hourly_mw IS NULL) AS missing_readings
FROM repaired GROUP BY site, loadshape
HAVING count(*) FILTER (WHERE raw_mw > 400) + count(*) FILTER (WHERE (raw_mw IS NULL OR raw_mw > 400) AND hourly_mw IS NOT NULL)
       + count(*) FILTER (WHERE hourly_mw IS NULL) > 0"""

# Default windows: the metered span (first hour-ending stamp to the last) split 70 / 15 / 15,
# inner bounds cut to the whole hour, the holdout closed one hour after the last stamp.
_WINDOWS_CTE = """,
span AS (
  SELECT min(begtime) + INTERVAL 1 HOUR AS first_ts, max(begtime) + INTERVAL 1 DAY AS last_ts FROM loadshape_profile
),
bounds AS (
  SELECT first_ts AS train_lo,
    date_trunc('hour', make_timestamp(epoch_us(first_ts) + CAST((epoch_us(last_ts) - epoch_us(first_ts)) * 0.70 AS BIGINT))) AS a,
    date_trunc('hour', make_timestamp(epoch_us(first_ts) + CAST((epoch_us(last_ts) - epoch_us(first_ts)) * 0.85 AS BIGINT))) AS b,
    last_ts + INTERVAL 1 HOUR AS holdout_hi
  FROM span
),
folds AS (SELECT * FROM range(0, {k}) AS f(fold)),
labelled AS (
  SELECT CAST(f.fold AS INTEGER) AS fold, t.site, t.datetime,
    CASE WHEN t.datetime >= w.train_lo - to_days(CAST(f.fold * 7 AS INTEGER)) AND t.datetime < w.a - to_days(CAST(f.fold * 7 AS INTEGER)) THEN 'train'
         WHEN t.datetime >= w.a - to_days(CAST(f.fold * 7 AS INTEGER)) AND t.datetime < w.b - to_days(CAST(f.fold * 7 AS INTEGER)) THEN 'validation'
         WHEN t.datetime >= w.b - to_days(CAST(f.fold * 7 AS INTEGER)) AND t.datetime < w.holdout_hi - to_days(CAST(f.fold * 7 AS INTEGER)) THEN 'holdout' END AS split
  FROM training t, bounds w, folds f
)"""
DATE_WINDOW_SPLIT_SQL = _history("SELECT site, datetime, split FROM labelled WHERE split IS NOT NULL",
                                 _TRAINING_CTE + _WINDOWS_CTE.format(k=1))
ROLLING_FOLDS_SQL = _history("SELECT fold, site, datetime, split FROM labelled WHERE split IS NOT NULL",
                             _TRAINING_CTE + _WINDOWS_CTE.format(k=3))
