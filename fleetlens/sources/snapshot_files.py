"""Readers for inventory snapshot files as delivered: JSON lines with
source-case keys under ``payer_id=…/year=…/month=…/day=…`` folders."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources.schemas import INSTANCE_FIELDS, SNAPSHOT_PARTITIONS, lower_type, source_schema


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column, and every nested struct field, to lower case."""
    return df.select(*[F.col(f"`{f.name}`").cast(lower_type(f.dataType)).alias(f.name.lower()) for f in df.schema.fields])


def read_snapshots(
    spark: SparkSession,
    path: str,
    fields: list[tuple[str, T.DataType]] = INSTANCE_FIELDS,
    partitions: list[str] = SNAPSHOT_PARTITIONS,
) -> DataFrame:
    """Read delivered snapshot files with a declared source-case schema.

    Keys without a declared column are ignored; partition values stay text
    with their leading zeros.  Returns lower-case columns in declared order
    (a field that is also a folder level, such as the account, is read from
    the folder name).
    """
    in_files = [(name, dtype) for name, dtype in fields if name not in partitions]
    raw = spark.read.schema(source_schema(in_files, partitions)).json(path)
    order = [name for name, _ in fields] + [p for p in partitions if p not in {n for n, _ in fields}]
    return lower_case_columns(raw.select(*[F.col(f"`{c}`") for c in order]))


#: Folder levels of written snapshots: the account is the last level so that
#: a rerun for one account replaces only that account's day.
WRITE_PARTITIONS = SNAPSHOT_PARTITIONS + ["accountid"]


def write_snapshots(
    rows: DataFrame,
    path: str,
    fields: list[tuple[str, T.DataType]] = INSTANCE_FIELDS,
    partitions: list[str] = WRITE_PARTITIONS,
) -> None:
    """Write curated (lower-case) snapshot rows as JSON lines with source-case
    keys, one folder per payer, day and account.

    Dynamic partition overwrite replaces only the account-days present in
    ``rows``; a run without rows replaces nothing.
    """
    columns = [F.col(name.lower()).cast(dtype).alias(name) for name, dtype in fields if name not in partitions]
    (
        rows.select(*columns, *partitions)
        .hint("rebalance", *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .json(path)
    )


SCHEMA_STORE = "inferred_at timestamp, schema string"
#: Files this much older than the last inference are read again, as a file can
#: appear later than its time says.
OVERLAP = timedelta(hours=1)


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds values of both, as schema inference would choose it."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        types = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            types[f.name] = common_type(types[f.name], f.dataType) if f.name in types else f.dataType
        return T.StructType([T.StructField(name, kind) for name, kind in types.items()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(common_type(a.elementType, b.elementType))
    return T.DoubleType() if {a, b} == {T.LongType(), T.DoubleType()} else T.StringType()


def extended_schema(spark: SparkSession, path: str, store: str) -> T.StructType:
    """The types of all keys under ``path``, from the ones last entered in
    ``store`` and the files that have come since; the result is entered again."""
    now = datetime.now(timezone.utc)
    try:
        entry = F.struct("inferred_at", "schema")
        last = spark.read.schema(SCHEMA_STORE).parquet(store).agg(F.max(entry)).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    reader = spark.read
    known = T.StructType()
    if last:
        since = last["inferred_at"].astimezone(timezone.utc) - OVERLAP
        reader = reader.option("modifiedAfter", f"{since:%Y-%m-%dT%H:%M:%S}").option("timeZone", "UTC")
        known = T.StructType.fromJson(json.loads(last["schema"]))
    try:
        new = reader.json(path).schema
    except AnalysisException as error:
        if not last or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return known
    schema = common_type(known, new)
    spark.createDataFrame([(now, schema.json())], SCHEMA_STORE).coalesce(1).write.mode("append").parquet(store)
    return schema


def infer_snapshots(
    spark: SparkSession, path: str, partitions: list[str] = SNAPSHOT_PARTITIONS, schema_store: str | None = None
) -> DataFrame:
    """Unify snapshot files whose keys drift between collection days.

    With a ``schema_store`` the types found are kept there, and a later run reads
    only new files to extend them.

    Schema inference runs distributed over all lines and takes the union of all keys; partition folders are found
    and read as text.  Keys that differ only by case are merged into one
    lower-case column, first non-NULL wins.
    """
    # a session of its own tells keys apart by case and leaves the caller's settings alone
    own = spark.newSession()
    own.conf.set("spark.sql.caseSensitive", "true")
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    inferred = extended_schema(own, path, schema_store) if schema_store else own.read.json(path).schema
    fields = [f for f in inferred.fields if f.name not in partitions]
    schema = T.StructType(fields + [T.StructField(p, T.StringType()) for p in partitions])
    raw = own.read.schema(schema).json(path)
    groups: dict[str, list[T.StructField]] = {}
    for f in raw.schema.fields:
        groups.setdefault(f.name.lower(), []).append(f)
    columns = []
    for name, same in groups.items():
        typed = [F.col(f"`{f.name}`").cast(lower_type(same[0].dataType)) for f in same]
        columns.append((typed[0] if len(typed) == 1 else F.coalesce(*typed)).alias(name))
    return raw.select(*columns)
