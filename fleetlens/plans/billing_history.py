"""Stored summaries of the bill that later deliveries extend.

Both tables here are kept by billing period.  A delivery writes a new version of
the periods it contains and leaves the files of all others as they are; readers
take each period's newest version, so that a job that stops half-way changes
nothing they see of the periods it had not finished.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import costs as O
from fleetlens.plans.common import resolve
from fleetlens.session import scratch_root
from fleetlens.sources.tables import FleetTables

#: Accuracy of stored distinct counts: 2^16 registers keep the relative error
#: under 1 %, far below the 5 % that reports allow; small sets are all but exact.
SKETCH_SIZE = 16

_VERSION = ["period", "version"]


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest version of each period under ``path``, or no rows if nothing is stored yet."""
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    # only folder names are read here: one row for each period
    newest = {r.period: r.version for r in rows.groupBy("period").agg(F.max("version").alias("version")).collect()}
    chosen = F.lit(False)
    for period, version in sorted(newest.items()):
        chosen = chosen | ((F.col("period") == period) & (F.col("version") == version))
    return rows.where(chosen)


def _store(rows: DataFrame, path: str, version: int) -> None:
    rows.withColumn("version", F.lit(version)).hint("rebalance", *_VERSION).write.partitionBy(*_VERSION).mode("append").parquet(path)


def _next_version(stored: DataFrame) -> int:
    return (stored.agg(F.max("version")).first()[0] or 0) + 1


def refresh_billing_summary(delivery: DataFrame, path: str, as_of: date) -> None:
    """Bring the billing summary under ``path`` up to date with ``delivery``,
    which has all lines of every billing period that it contains.

    Only these periods are summed up and written.  Delivering the same again
    leaves the summary's rows as they are."""
    summary = O.billing_summary(delivery, as_of).withColumn("period", F.concat_ws("-", "year", "month"))
    current = _stored(delivery.sparkSession, path, _ddl(summary))
    _store(summary, path, _next_version(current))


def stored_billing_summary(spark: SparkSession, path: str, as_of: date, lines: DataFrame) -> DataFrame:
    """The billing summary under ``path``, with its ``period`` and the ``version`` that wrote it.

    ``lines`` gives the column types only; it is not read."""
    return _stored(spark, path, _ddl(O.billing_summary(lines, as_of).withColumn("period", F.lit(""))))


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields) + ", version int"


SKETCH_SCHEMA = "product_code string, sketch binary, period string, version int"


def add_resource_summaries(lines: DataFrame, path: str) -> None:
    """Store one summary of the billed resources for each billing period and product of ``lines``.

    A summary has a fixed size however many resources it stands for."""
    # an empty id is a value too, which the sketch would leave out as text
    resource = F.when(F.col("line_item_resource_id").isNotNull(), F.xxhash64("line_item_resource_id"))
    summaries = lines.groupBy(
        F.col("line_item_product_code").alias("product_code"), F.col("billing_period").alias("period")
    ).agg(F.hll_sketch_agg(resource, SKETCH_SIZE).alias("sketch"))
    _store(summaries, path, _next_version(_stored(lines.sparkSession, path, SKETCH_SCHEMA)))


def resource_counts(spark: SparkSession, path: str) -> DataFrame:
    """Distinct billed resources per product for every span of stored billing
    periods in which the product was billed, from the summaries alone."""
    stored = _stored(spark, path, SKETCH_SCHEMA)
    periods = F.array(*[F.lit(r.period) for r in stored.select("period").distinct().orderBy("period").collect()])
    begin = F.explode(F.filter(periods, lambda p: p <= F.col("period"))).alias("from_period")
    end = F.explode(F.filter(periods, lambda p: p >= F.col("period"))).alias("to_period")
    spans = stored.select("product_code", "sketch", "period", begin).select("product_code", "sketch", "from_period", end)
    return spans.groupBy("product_code", "from_period", "to_period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("resource_id_count")
    )


def resource_count_history(
    spark: SparkSession, root: str, path: str | None = None, as_of: date | str | None = None
) -> DataFrame:
    """Summarise the recent billing periods and count each product's resources over every span of them."""
    a, _ = resolve(as_of)
    path = path or f"{scratch_root(spark)}/billed-resources-{uuid.uuid4().hex}"
    add_resource_summaries(O.recent_periods(FleetTables.of(spark, root).billing_items, a), path)
    return resource_counts(spark, path)
