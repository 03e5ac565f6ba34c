"""burnbook: hourly gas-burn accounting and forecasting for a fleet of plant sites, on Spark.

Daily fuel trades, unit meter readings, availability sheets and market and weather feeds are
turned into one hourly table per site; each day's burn is spread over its hours in proportion
to generation; the data is audited and repaired; calendar and lag features feed one boosted-tree
model per site; and week-ahead hourly and daily forecasts are produced under availability limits.

Every step is a function from DataFrame to DataFrame (or Column to Column), so the whole
workload is one lazy Spark plan per job that Catalyst optimises and the cluster runs.
"""

__version__ = "0.1.0"
