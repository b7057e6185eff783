"""Table scans of the registry's stored tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetline.schemas import REGISTER_COLUMNS, register_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table; filters and projections push down into the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """Read a register table with the declared schema, columns in register order.

    The explicit schema keeps partition values such as region ``"02"`` as strings
    (partition inference would make them integers) and lets an empty table be read.
    """
    return spark.read.schema(register_schema()).parquet(path).select(*REGISTER_COLUMNS)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed-lines table."""
    return read_table(spark, folder, "vehicle_lines")
