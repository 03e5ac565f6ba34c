"""Workload constants: the conventions of the plant data and the defaults of each step.

All of them are parameters of the functions that use them; this module only names the defaults.
"""

from __future__ import annotations

# Generation is stamped hour-ending; a gas day opens with the hour ending 10:00, so the gas
# day of an hour-ending stamp is the date of the stamp moved back this many hours.
GAS_DAY_OFFSET_HOURS = 10

# A gas day starts at this wall-clock hour; forecast horizons start from it.
GAS_DAY_START_HOUR = 9

# Sub-hourly meter series end with this suffix; their rows add up to the hour.
SUBHOURLY_SUFFIX = "- Net Generation-5m"

# Availability sheets: unit columns carry this phrase in their header, and the sheet name of
# a workbook's data sheet contains this token.
UNIT_HEADER_MARKER = "high effective limit"
DATA_SHEET_TOKEN = "avail"
TIME_HEADER = "datetime"
AVAILABILITY_FOLDER = "availability/"
FORECAST_FOLDER = "forecast/"
LOCK_FILE_PREFIX = "~$"

# Spreadsheet serial dates count days from this date.
SERIAL_DATE_EPOCH = "1899-12-30 00:00:00"

# Stamp formats of the availability sheets, tried in this order.
AVAILABILITY_STAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm")

# Stamp format of the market and weather feed records (hour-ending).
FEED_STAMP_FORMAT = "M/d/yyyy H:mm:ss"

# Feed series tokens: the text in the last parentheses of a feed key.
FORECAST_TOKENS = {
    "load": "LOAD_FORECAST",
    "net_load": "NET_LOAD_FORECAST_CURRENT",
    "offline_ng": "NG_CAPACITY_OFFLINE",
    "offline_coal": "COAL_CAPACITY_OFFLINE",
    "wind": "WINDFCST_HOURLY",
    "temperature": "WSI_FC15_FEEL",
    "wind_speed": "WSI_FC15_WIND",
}
ACTUAL_TOKENS = {
    "load": "BIDCLOSE_LOAD_FORECAST",
    "net_load": "NET_LOAD_FORECAST_BID_CLOSE",
    "offline_ng": "NG_CAPACITY_OFFLINE",
    "offline_coal": "COAL_CAPACITY_OFFLINE",
    "wind": "WINDGEN_HOURLY",
    "temperature": "WSI_TRADER_FEELS_TEMP",
    "wind_speed": "WSI_TRADER_WIND",
}

# Trade filters.
BURN_STRATEGY = "Burn"
VOID_STATUS = "Void"

# Repair and audit thresholds.
SPIKE_LIMIT_MW = 400.0
HEAT_RATE_BAND = (5.0, 20.0)
FAR_FUTURE = "2030-01-01 00:00:00"

# Forecast constraints: the capacity and heat rate used when a site has no entry.
DEFAULT_CAPACITY_MW = 200.0
DEFAULT_HEAT_RATE = 8.0
HORIZON_HOURS = 168
HISTORY_TAIL_ROWS = 48

# Boosted-tree settings of the burn models.
GBT_TREES = 200
GBT_DEPTH = 6
GBT_STEP = 0.05
GBT_SEED = 42

AUTOREGRESSIVE_FEATURES = (
    "load_final", "wind_final", "temperature_final", "availability_mw", "utilization",
    "hour", "day_of_week", "month", "gas_lag_1", "gas_lag_24", "gas_roll_24",
)
DIRECT_FEATURES = (
    "year", "month", "day_of_week", "hour", "wind_forecast", "temperature_forecast",
    "wind_speed_forecast",
)
# Weather drivers of the model that trains on actual weather.
ACTUAL_DRIVER_FEATURES = (
    "year", "month", "day_of_week", "day", "hour", "wind_speed_actual", "temperature_actual",
)
LABEL = "hourly_gas_burn_MMBtu"
