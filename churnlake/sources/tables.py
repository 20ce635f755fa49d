"""Readers for the HR tables with declared schemas.

Every reader takes the folder that holds the tables and reads
``<folder>/<table>.parquet`` with an explicit schema, so no job depends on
schema inference and a changed file fails loudly instead of silently
producing nulls.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.functions.numeric import nan_to_null
from churnlake.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, T.TimestampNTZType)
    return stored == declared


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when a declared column is missing or has another type."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _same_type(found[field.name], field.dataType):
            problems.append(
                f"{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Files whose stored schema was already checked, by (path, size, change time);
# a rewritten file has a new change time and is checked again.
_VERIFIED: set[tuple[str, int, int, str]] = set()


def _file_stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    status = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath)
    return int(status.getLen()), int(status.getModificationTime())


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None, verify: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    With ``verify`` the file footer is compared with the declaration first
    (a metadata read, no data scan) and a mismatch raises SchemaMismatch.
    A file already checked unchanged is not read again.
    """
    schema = schema or schemas.TABLE_SCHEMAS[name]
    path = table_path(tables_dir, name)
    if verify:
        key = (path, *_file_stamp(spark, path), schema.json())
        if key not in _VERIFIED:
            check_schema(spark.read.parquet(path).schema, schema, name)
            _VERIFIED.add(key)
    return spark.read.schema(schema).parquet(path)


def with_nan_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by null in the given double columns, keeping column order."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: nan_to_null(F.col(c)) for c in present})


def load_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments")


def load_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employees table with NaN measures read as null."""
    return with_nan_as_null(read_table(spark, tables_dir, "employees"), schemas.MEASURES)


def load_hr_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hr_extract")


def load_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction log exactly as stored (NaN kept)."""
    return read_table(spark, tables_dir, "prediction_logs")


def load_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_requests")


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table (e.g. the operational PostgreSQL tables) in
    parallel slices of a numeric key, then enforce the declared schema.

    Spark issues ``num_partitions`` range queries on ``partition_column``;
    bounds only shape the slices, no row is filtered out.  Columns are cast
    to the declared types and a missing column raises SchemaMismatch.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned reads need lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{table}: missing columns {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
