"""Reading the landed tables.

Tables are parquet datasets named ``<root>/<name>.parquet``.  Readers return lazy DataFrames; column
pruning and filters are left to Catalyst so they reach the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "markets",
    "market_prices",
    "indicator_obs",
    "indicator_catalog",
    "forecasts",
    "direction_calls",
    "news_pages",
    "crawl_runs",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a file stream; the schema is taken from the files already there."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        # A table landed as one file: watch its folder for that file name (the file source needs a folder).
        folder, file_name = os.path.split(local)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
