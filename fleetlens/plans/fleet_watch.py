"""What needs attention: accounts that are no longer collected, unusual spend and upgrades that are due."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.costs import RUNNING_USAGE_TYPES, amortized_cost
from fleetlens.functions.dates import day_date, shift_days, to_date_value
from fleetlens.functions.versions import major_rank_keys
from fleetlens.operators.catalog import available_majors, latest_minor_versions, support_lifecycle_dates
from fleetlens.operators.costs import money, usage_days
from fleetlens.plans.common import resolve
from fleetlens.plans.inventory_reports import instance_support_status
from fleetlens.sources.tables import FleetTables

#: Days that collection gaps are looked for in.
COLLECTION_DAYS = 30
#: Days of spend that are judged, and days before each that it is compared with.
JUDGED_DAYS, BASELINE_DAYS = 30, 28
#: Days ahead in which the end of standard support calls for an upgrade.
UPGRADE_HORIZON = 730


def collection_health(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Per account and feed: last delivered day, delivered days of the last 30 and the longest gap among them.

    Accounts come from the organization and from the feeds themselves, so that
    one that never delivered anything is listed with a gap of all 30 days.
    """
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    first = shift_days(d, 1 - COLLECTION_DAYS)
    feeds = {"instances": t.instances, "clusters": t.clusters, "snapshots": t.instance_snapshots}
    rows = t.organization.select(F.col("id").alias("accountid"), F.lit(None).cast("string").alias("feed"), F.lit(None).cast("date").alias("day"))
    for feed, table in feeds.items():
        rows = rows.union(table.select("accountid", F.lit(feed), day_date("collection_date")))

    def delivered(feed: str) -> Column:
        own = F.col("feed") == feed
        return F.struct(
            F.lit(feed).alias("feed"),
            F.max(F.when(own & (F.col("day") <= F.lit(d)), F.col("day"))).alias("last_day"),
            # at most 30 places, counted from 1
            F.collect_set(F.when(own & F.col("day").between(first, d), F.datediff("day", F.lit(first)) + 1)).alias("places"),
        )

    accounts = rows.groupBy("accountid").agg(F.array(*map(delivered, feeds)).alias("feeds"))
    ends = F.sort_array(F.concat(F.array(F.lit(0), F.lit(COLLECTION_DAYS + 1)), "places"))
    gaps = F.zip_with(F.slice("ends", 2, F.size("places") + 1), F.slice("ends", 1, F.size("places") + 1), lambda b, a: b - a - 1)
    return (
        accounts.select("accountid", F.inline("feeds"))
        .withColumn("ends", ends)
        .select("accountid", "feed", "last_day", F.size("places").alias("collected_days"), F.array_max(gaps).alias("longest_gap"))
    )


def spend_anomalies(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Amortized database cost of each account on each of the last 30 days, and whether it
    stands out from the 28 days before: by more than 1 and by more than three standard deviations.

    Days without bill lines cost nothing and count like the others.
    """
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    first, last = shift_days(a, -JUDGED_DAYS - BASELINE_DAYS), shift_days(a, -1)
    lines = usage_days(t.billing_items, first, last).where(
        (F.col("line_item_product_code") == "AmazonRDS") & F.col("line_item_line_item_type").isin(*RUNNING_USAGE_TYPES)
    )
    daily = lines.groupBy(
        F.col("line_item_usage_account_id").alias("account_id"), F.to_date("line_item_usage_start_date").alias("usage_day")
    ).agg(money(F.coalesce(F.sum(amortized_cost()), F.lit(0))).alias("cost"))
    # one entry for each of the 58 days at most
    spent = daily.groupBy("account_id").agg(F.map_from_entries(F.collect_list(F.struct("usage_day", "cost"))).alias("costs"))
    every_day = spent.select("account_id", "costs", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("usage_day")).select(
        "account_id", "usage_day", money(F.coalesce(F.try_element_at("costs", "usage_day"), F.lit(0))).alias("cost")
    )
    before = Window.partitionBy("account_id").orderBy("usage_day").rowsBetween(-BASELINE_DAYS, -1)
    amount = F.col("cost").cast("double")
    above = amount - F.col("baseline")
    return (
        every_day.withColumns({"baseline": F.avg(amount).over(before), "spread": F.stddev_samp(amount).over(before)})
        .where(F.col("usage_day") >= F.lit(shift_days(a, -JUDGED_DAYS)))
        .select("account_id", "usage_day", "cost", "baseline", ((above > 1) & (above > 3 * F.col("spread"))).alias("anomaly"))
    )


def upgrade_plan(
    spark: SparkSession,
    root: str,
    day: date | str | None = None,
    as_of: date | str | None = None,
    horizon: date | str | None = None,
) -> DataFrame:
    """Instances whose standard support has ended or ends by ``horizon`` (two years
    ahead by default), with the nearest higher major version that is supported beyond it.

    The target is NULL where no available major version outlasts the horizon.
    """
    t = FleetTables.of(spark, root)
    a, d = resolve(as_of, day)
    until = (to_date_value(horizon) if horizon is not None else shift_days(a, UPGRADE_HORIZON)).isoformat()
    due = instance_support_status(spark, root, d, a).where(F.col("standard_support_end") <= until)

    first, second = major_rank_keys("majorengineversion")
    lasting = (
        available_majors(t.engine_versions)
        .join(support_lifecycle_dates(t.major_versions), ["engine", "majorengineversion"], "left")
        .where(F.col("standard_support_end").isNull() | (F.col("standard_support_end") > until))
        .groupBy("engine", first.alias("first"), second.alias("second"))
        .agg(F.max("majorengineversion").alias("major"))
        .where("first IS NOT NULL")
        .groupBy("engine")
        .agg(F.collect_list(F.struct("first", "second", "major")).alias("majors"))  # an engine's majors in the catalog
    )
    own_first, own_second = major_rank_keys("current_major_version")
    higher = F.filter(
        "majors", lambda m: (m["first"] > own_first) | ((m["first"] == own_first) & (m["second"] > own_second))
    )
    minors = latest_minor_versions(t.engine_versions).select(
        "engine", F.col("majorengineversion").alias("target_major_version"), F.col("latest_minor_version").alias("target_minor_version")
    )
    return (
        due.join(lasting, "engine", "left")
        .withColumn("target_major_version", F.array_min(higher)["major"])
        .join(minors, ["engine", "target_major_version"], "left")
        .select(
            "accountid",
            "region",
            "dbinstanceidentifier",
            "engine",
            "engineversion",
            "current_major_version",
            "standard_support_end",
            F.datediff(F.col("standard_support_end").cast("date"), F.lit(a)).alias("days_left"),
            "target_major_version",
            "target_minor_version",
        )
    )
