"""Report operators: functions from telemetry DataFrames to report DataFrames."""
