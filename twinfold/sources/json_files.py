"""Readers for tables exported as one JSON document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from twinfold.functions.quoting import identifier


def read_json_records(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read ``[{"column": value, ...}, ...]``, one row per object."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def read_json_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``{"column": {"index": value, ...}, ...}``, one row per file and index.

    The index is only used to join the columns into rows. Missing values are null.
    """
    fields = StructType.fromDDL(schema).fields
    map_schema = StructType(
        [StructField(f.name, MapType(StringType(), f.dataType)) for f in fields]
    )
    documents_df = read_json_records(spark, path, map_schema)
    df = None
    for field in fields:
        column_df = documents_df.select(
            F.col("_metadata.file_path").alias("_file"),
            F.explode(identifier(field.name)).alias("_index", field.name),
        )
        df = (
            column_df if df is None else df.join(column_df, ["_file", "_index"], "full")
        )
    return df.drop("_file", "_index")
