"""fleetlens: fleet-wide database telemetry reports on Spark.

Every report is a function from DataFrames of collected telemetry to a
DataFrame keyed by database (and capture time for state tables), so one Spark
job answers a question for all databases of a fleet at once.
"""

__version__ = "0.1.0"
