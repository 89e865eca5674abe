"""Runnable jobs and reports. Each takes a SparkSession and the folder holding the
source tables (``<name>.parquet``) and returns a DataFrame."""
