"""The database bill next to the inventory: who pays for what, and what one side does not know."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import costs as C
from fleetlens.functions.dates import add_months, day_text, days_between, month_start, shift_days
from fleetlens.operators import costs as O
from fleetlens.plans.common import resolve
from fleetlens.sources.tables import FleetTables


def latest_tag_values(instances: DataFrame, key: str) -> DataFrame:
    """``(arn, tag_value)`` for every instance ARN: the value of the tag ``key``
    (exact text) in its newest collection, null if it has none there."""
    valued = F.filter("taglist", lambda tag: (tag["key"] == key) & (tag["value"] != ""))
    value = F.array_max(F.transform(valued, lambda tag: tag["value"]))
    newest = F.max(F.struct("collection_date", value.alias("tag_value")))
    return instances.groupBy(F.col("dbinstancearn").alias("arn")).agg(newest["tag_value"].alias("tag_value"))


def tag_cost_allocation(spark: SparkSession, root: str, key: str = "team", as_of: date | str | None = None) -> DataFrame:
    """Database cost of three months by the value of an instance tag.

    What no tag explains is ``untagged`` (a known instance), ``not_in_inventory``
    (an unknown one) or ``shared`` (clusters, snapshots and lines without a
    resource), so that each month adds up to all its lines.  Lines are summed by
    resource before the join, which leaves one row for those without one.
    """
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    lines = t.billing_items.where((F.col("line_item_product_code") == "AmazonRDS") & C.not_container_task())
    spend = (
        O.usage_months(lines, a)
        .groupBy(
            F.trunc(F.to_date("line_item_usage_start_date"), "month").alias("usage_month"),
            F.col("line_item_resource_id").alias("arn"),
        )
        .agg(O.money(F.sum("line_item_unblended_cost")).alias("cost"))
    )
    known = latest_tag_values(t.instances, key).withColumn("known", F.lit(True))
    status = (
        F.when(F.col("tag_value").isNotNull(), "tagged")
        .when(F.col("known"), "untagged")
        .when(F.contains("arn", F.lit(":db:")), "not_in_inventory")
        .otherwise("shared")
    )
    return (
        spend.join(known, "arn", "left")
        .groupBy("usage_month", status.alias("status"), "tag_value")
        .agg(O.money(F.sum("cost")).alias("cost"))
    )


def bill_reconciliation(spark: SparkSession, root: str, month: date | None = None, as_of: date | str | None = None) -> DataFrame:
    """Instances billed in a month next to those collected in it, by ARN.

    Those on one side only point to accounts that are not collected, or to
    instances that cost nothing or were billed under another name.
    """
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    first = month_start(month) if month else add_months(month_start(a), -1)
    last = shift_days(add_months(first, 1), -1)
    arn = F.lower("line_item_resource_id")
    lines = t.billing_items.where(
        (F.col("line_item_product_code") == "AmazonRDS")
        & F.col("line_item_line_item_type").isin(*C.RUNNING_USAGE_TYPES)
        & F.contains(arn, F.lit(":db:"))
    )
    billed = (
        O.usage_days(lines, first, last)
        .groupBy(arn.alias("instance_arn"))
        .agg(
            F.count_distinct(F.to_date("line_item_usage_start_date")).alias("billed_days"),
            O.money(F.sum("line_item_unblended_cost")).alias("cost"),
        )
    )
    collected = (
        t.instances.where(days_between("collection_date", first, last))
        .groupBy(F.lower("dbinstancearn").alias("instance_arn"))
        .agg(F.count_distinct(day_text("collection_date")).alias("collected_days"))
    )
    status = (
        F.when(F.col("collected_days").isNull(), "only_billed")
        .when(F.col("billed_days").isNull(), "only_collected")
        .otherwise("matched")
    )
    return billed.join(collected, "instance_arn", "full").select(
        "instance_arn",
        status.alias("status"),
        F.coalesce("billed_days", F.lit(0)).cast("long").alias("billed_days"),
        F.coalesce("collected_days", F.lit(0)).cast("long").alias("collected_days"),
        O.money(F.coalesce("cost", F.lit(0))).alias("cost"),
    )
