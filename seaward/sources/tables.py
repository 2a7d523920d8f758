"""Strict readers for the stored tables.

A table is read with its declared schema.  Before the scan, the schemas stored in the
Parquet footers of all its files are merged and compared with the declared one: two
files that disagree on a column's type, or a stored type that differs from the
declared one, fail the read, so values are never silently cast.  Only footers are
consulted (in parallel when there are many files), so the check scans no data, and
the checked relation itself is the one that is scanned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seaward import schema as S


class SchemaMismatchError(ValueError):
    """A stored table's column types differ from its declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(stored: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise ``SchemaMismatchError`` when ``stored`` lacks or retypes a declared column."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Scan Parquet at ``path`` with the declared schema after checking the stored one."""
    try:
        relation = spark.read.option("mergeSchema", "true").parquet(path)
    except Exception as err:
        if "CANNOT_MERGE_SCHEMAS" in str(err):
            raise SchemaMismatchError(f"{path}: files disagree on column types") from err
        raise
    stored = relation.schema
    check_schema(stored, declared, path)
    return relation.select(*[F.col(f.name) for f in declared.fields])


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (``seaward.schema.TABLES``) from a folder."""
    return read_table(spark, table_path(tables_dir, name), S.TABLES[name])


def read_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "shipments")


def read_shipment_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "shipment_updates")


def read_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "disruption_alerts")


def read_triage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "triage_runs")


def read_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "model_replies")


def read_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "ports")
