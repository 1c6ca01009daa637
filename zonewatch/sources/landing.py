"""Declared schemas of the landing tables and a reader that enforces them.

Each landed CSV fragment is kept line by line.  Reading with a declared
schema (never inference) keeps the plan stable, lets Parquet prune columns
and push filters, and fails early when a delivery changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LINE_COLUMNS = [
    T.StructField("batch_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("zone_raw", T.StringType()),
    T.StructField("date_raw", T.StringType()),
    T.StructField("value_raw", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
]

_FIELD_LINES = [
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
]

SCHEMAS: dict[str, T.StructType] = {
    # Situation-report and response fragment lines: one row per CSV line.
    "sitrep_lines": T.StructType(_LINE_COLUMNS),
    "response_lines": T.StructType(_LINE_COLUMNS),
    # Mobility, population and travel-matrix lines: the split fields of a line.
    "mobility_lines": T.StructType(_FIELD_LINES),
    "population_lines": T.StructType(_FIELD_LINES),
    "travel_matrix_lines": T.StructType(_FIELD_LINES),
    "zone_aliases": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("observed_name", T.StringType()),
        T.StructField("canonical_nom", T.StringType()),
    ]),
    "zone_boundaries": T.StructType([
        T.StructField("feature_id", T.LongType()),
        T.StructField("properties", T.StructType([
            T.StructField("zone", T.StringType()),
            T.StructField("province", T.StringType()),
            T.StructField("borders_rwanda", T.BooleanType()),
        ])),
        T.StructField("geometry", T.StringType()),
    ]),
    "bulletins": T.StructType([
        T.StructField("bulletin_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder of landed Parquet files of one table as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
