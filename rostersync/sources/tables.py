"""Readers for the directory feed and the tracker tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostersync.schema import ENTRY_ATTRIBUTES, ENTRY_SCHEMA, MAP_ENTRY_SCHEMA, BATCH_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Read several tables of a data folder into a name -> DataFrame mapping."""
    return {n: read_table(spark, data_dir, n) for n in names}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a tracker table straight from its database.

    Give a numeric ``partition_column`` with bounds to split the read into
    ``num_partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def read_entries(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    layout: str = "columns",
    attributes: list[str] | None = None,
    map_column: str = "attributes",
) -> DataFrame:
    """Read exported directory entries with a declared schema, never an inferred one.

    ``layout="columns"`` expects one column per attribute; ``layout="map"`` expects
    the attributes in one ``map<string,string>`` column, and each listed attribute
    becomes its own column (a missing name gives NULL; names match exactly). Only
    the entry key, the batch columns and the listed attributes are kept.
    """
    attributes = attributes or ENTRY_ATTRIBUTES
    batch = [n for n, _ in BATCH_COLUMNS]
    if layout == "columns":
        df = spark.read.schema(ENTRY_SCHEMA).format(fmt).load(path)
        return df.select(*batch, *[F.col(a).cast("string").alias(a) for a in attributes])
    if layout == "map":
        schema = T.StructType(
            MAP_ENTRY_SCHEMA.fields[:-1]
            + [T.StructField(map_column, T.MapType(T.StringType(), T.StringType()), True)]
        )
        df = spark.read.schema(schema).format(fmt).load(path)
        return flatten_attribute_map(df, map_column, attributes)
    raise ValueError(f"unknown entry layout {layout!r}")


def flatten_attribute_map(df: DataFrame, map_column: str, attributes: list[str] | None = None) -> DataFrame:
    """Turn a name -> value attribute map into one string column per listed name."""
    attributes = attributes or ENTRY_ATTRIBUTES
    batch = [n for n, _ in BATCH_COLUMNS]
    m = F.col(map_column)
    return df.select(*batch, *[F.try_element_at(m, F.lit(a)).alias(a) for a in attributes])


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    mode: str = "append",
    num_partitions: int | None = None,
) -> None:
    """Publish a DataFrame (a mirror version, a stats row) to a database table.

    ``num_partitions`` caps the number of concurrent connections: the frame is
    coalesced to that many partitions, each writing over its own connection.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
