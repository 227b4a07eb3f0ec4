"""Reports over the published datasets.

A refresh writes its six datasets into a folder of its own and is entered in the
publication list when all of them are complete.  Readers take the newest entry,
so that they always see datasets of one refresh, also while the next one runs.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fleetlens.functions.dates import add_months, day_date, days_between, month_start, shift_days
from fleetlens.operators.backups import fresh_flag
from fleetlens.operators.costs import money, ts_literal
from fleetlens.plans.common import resolve
from fleetlens.plans.io_reports import RECOMMENDED
from fleetlens.plans.refresh import refresh_datasets
from fleetlens.session import ensure_utc, scratch_root
from fleetlens.sources.tables import FleetTables

PUBLICATION_SCHEMA = "as_of date, published_at timestamp, datasets map<string,struct<path:string,schema:string>>"


@dataclass(frozen=True)
class PublishedDatasets:
    """Lazy handles on the datasets of one refresh."""

    spark: SparkSession
    datasets: dict[str, tuple[str, str]]

    @classmethod
    def latest(cls, spark: SparkSession, store: str, as_of: date) -> PublishedDatasets:
        """The newest complete refresh for ``as_of`` under ``store``."""
        ensure_utc(spark)
        listed = spark.read.schema(PUBLICATION_SCHEMA).parquet(f"{store}/publications").where(F.col("as_of") == as_of)
        newest = listed.agg(F.max_by("datasets", "published_at")).first()[0]
        if newest is None:
            raise LookupError(f"no refresh for {as_of} has been published under {store}")
        return cls(spark, {name: tuple(entry) for name, entry in newest.items()})

    def table(self, name: str) -> DataFrame:
        """One dataset; its folders' values keep the type they were written with."""
        path, schema = self.datasets[name]
        return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(path)


def publish_refresh(spark: SparkSession, root: str, store: str, as_of: date) -> None:
    """Refresh all datasets for ``as_of`` and add them to the publications of ``store``."""
    t = FleetTables.of(spark, root)
    paths = refresh_datasets(t, as_of, f"{store}/refresh-{uuid.uuid4().hex}")
    schemas = {name: spark.read.parquet(path).schema for name, path in paths.items()}
    entry = {name: (path, _text_folders(schemas[name]).json()) for name, path in paths.items()}
    row = [(as_of, datetime.now(timezone.utc), entry)]
    spark.createDataFrame(row, PUBLICATION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/publications")


def _text_folders(schema: StructType) -> StructType:
    """``schema`` with the year and month folders as text, which keeps their leading zeros."""
    for field in schema.fields:
        if field.name in ("year", "month"):
            field.dataType = StringType()
    return schema


def accounts_at_a_glance(published: PublishedDatasets, as_of: date) -> DataFrame:
    """One row for each account that was collected or billed: fleet size and
    instances past standard support on its latest day, that day's backup
    coverage, maintenance pending in two weeks, and the storage advice and
    spend of the last complete month."""
    day = shift_days(as_of, -2)
    month = add_months(month_start(as_of), -1)
    instance = ["accountid", "region", "dbinstanceidentifier"]
    past = F.max((~F.col("rds_support_status").eqNullSafe("Standard Support")).cast("int"))
    inventory = (
        published.table("inventory")
        .where(F.col("collection_date") < shift_days(day, 1).isoformat())
        .groupBy(*instance, day_date("collection_date").alias("collection_day"))
        .agg(past.alias("past"))
        .groupBy("accountid", "collection_day")
        .agg(F.count("*").alias("instances"), F.sum("past").alias("past_standard_support"))
        .groupBy("accountid")
        .agg(F.max(F.struct("collection_day", "instances", "past_standard_support")).alias("latest"))
        .select("accountid", "latest.*")
    )
    coverage = (
        published.table("backups")
        .where(F.col("collection_date") < shift_days(day, 1).isoformat())
        .groupBy("accountid", day_date("collection_date").alias("collection_day"))
        .agg(F.avg(fresh_flag("dbsnapshotidentifier").cast("double")).alias("avg_coverage"))
    )
    pending = (
        published.table("maintenance")
        .where(days_between("collection_date", shift_days(day, -13), day) & F.col("action").isNotNull())
        .groupBy("accountid")
        .agg(F.count_distinct("region", "dbinstanceidentifier", "action").alias("pending_actions"))
    )
    advice = (
        published.table("io_optimization")
        .where((F.col("usage_month") == ts_literal(month)) & (F.col("recommendation") == RECOMMENDED))
        .groupBy(F.col("account_id").alias("accountid"))
        .agg(F.count_distinct("region", "dbclusteridentifier").alias("io_recommended"))
    )
    # the folders' year and month are the billing period's
    billed = (F.col("year") == f"{month:%Y}") & (F.col("month") == f"{month:%m}")
    spend = (
        published.table("cost_summary")
        .where(billed)
        .groupBy(F.col("account_id").alias("accountid"))
        .agg(money(F.sum("unblended_cost")).alias("unblended_cost"))
    )
    rows = inventory.join(spend, "accountid", "full").join(coverage, ["accountid", "collection_day"], "left")
    rows = reduce(lambda left, right: left.join(right, "accountid", "left"), [pending, advice], rows)
    counts = ["instances", "past_standard_support", "pending_actions", "io_recommended"]
    return rows.select(
        "accountid",
        "collection_day",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts[:2]],
        "avg_coverage",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts[2:]],
        money(F.coalesce("unblended_cost", F.lit(0))).alias("unblended_cost"),
    )


def account_overview(spark: SparkSession, root: str, store: str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Refresh the datasets, publish them under ``store`` and sum up each account from them."""
    a, _ = resolve(as_of)
    store = store or f"{scratch_root(spark)}/published-{uuid.uuid4().hex}"
    publish_refresh(spark, root, store, a)
    return accounts_at_a_glance(PublishedDatasets.latest(spark, store, a), a)
