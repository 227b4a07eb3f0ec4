"""Backup coverage reports.

All of them read backup rows: each instance collection with the newest
same-day snapshot that covers it (its cluster's for cluster members) and a
``fresh`` flag, copied per account-name and catalog match.  The day window of
a report is applied to both the instance and the snapshot scans.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import add_months, day_date, day_text, months_before, shift_days
from fleetlens.operators import backups as B
from fleetlens.operators.filters import filter_list
from fleetlens.operators.inventory import instances_in_window
from fleetlens.plans.common import coverage_band, instance_count, resolve, top_k, with_total
from fleetlens.plans.inventory_reports import scoped, scoped_instances
from fleetlens.sources.tables import FleetTables


def backup_rows(t: FleetTables, first: date | None = None, last: date | None = None) -> DataFrame:
    """Backup rows of the days from ``first`` to ``last`` within the tables' scope."""
    return scoped(t, _all_backup_rows(t, first, last))


def _all_backup_rows(t: FleetTables, first: date | None, last: date | None) -> DataFrame:
    return B.backup_rows(
        t.instances,
        t.membership_source,
        t.instance_snapshots,
        t.cluster_snapshots,
        t.organization,
        t.engine_versions,
        first,
        last,
        t.day_partitions,
    )


def _avg_fresh() -> F.Column:
    return F.avg(F.col("fresh").cast("double"))


# ------------------------------------------------------------------ building blocks


def latest_instance_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest instance snapshot per account, instance name and collection day."""
    return B.latest_instance_snapshot(FleetTables.of(spark, root).instance_snapshots)


def latest_cluster_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest cluster snapshot per account, cluster and collection day."""
    return B.latest_cluster_snapshot(FleetTables.of(spark, root).cluster_snapshots)


def instance_backup_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Every instance collection with its newest same-day backup and whether it is at most a day old."""
    t = FleetTables.of(spark, root)
    return B.instance_backup_freshness(scoped_instances(t), t.membership_source, t.instance_snapshots, t.cluster_snapshots)


def backup_view(spark: SparkSession, root: str) -> DataFrame:
    """Every instance collection with its newest same-day snapshot and the version columns."""
    t = FleetTables.of(spark, root)
    rows = B.backup_view(
        scoped_instances(t), t.membership_source, t.instance_snapshots, t.cluster_snapshots, t.organization, t.engine_versions
    )
    # an account may have several names, each with its own copy of the rows
    return filter_list(rows, "accountname", t.scope.account_names if t.scope else None)


# ------------------------------------------------------------------ one day


def backup_kpis(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Instances, backup disabled, without a fresh backup and average coverage."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    rows = backup_rows(t, d, d)
    return rows.agg(
        instance_count().alias("instances"),
        F.count_if(F.coalesce(F.col("backupretentionperiod") == 0, F.lit(False))).alias("backup_disabled"),
        F.count_if(F.col("fresh") == 0).alias("without_fresh_backup"),
        _avg_fresh().alias("avg_coverage"),
    ).select(F.lit(d).alias("collection_day"), "*")


def backup_coverage_by_account_region(
    spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None
) -> DataFrame:
    """Average fresh-backup coverage per account name and region on one day."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    return (
        backup_rows(t, d, d)
        .groupBy("accountname", "region")
        .agg(_avg_fresh().alias("avg_coverage"))
        .orderBy(F.col("avg_coverage").desc(), "accountname", "region")
    )


def backup_coverage_by_engine(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Average fresh-backup coverage per engine on one day."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    return (
        backup_rows(t, d, d)
        .groupBy("engine")
        .agg(_avg_fresh().alias("avg_coverage"))
        .orderBy(F.col("avg_coverage").desc(), "engine")
    )


# ------------------------------------------------------------------ windows

#: Leader boards: grouping column, how many to keep, window as (first, last)
#: offsets from as_of, and whether exactly 0.9 is in the upper band.
LEADER_BOARDS = {
    "engine": ("engine", 10, (-13, 0), False),
    "region": ("region", 5, (-13, 0), False),
    "account": ("accountname", 5, (-14, -1), True),
}


def backup_leaders(spark: SparkSession, root: str, by: str = "engine", as_of: date | str | None = None) -> DataFrame:
    """Fourteen-day coverage of the leading groups with the overall average
    and a coverage band."""
    column, k, (lo, hi), upper_at_ninety = LEADER_BOARDS[by]
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    rows = backup_rows(t, shift_days(a, lo), shift_days(a, hi))
    groups = rows.groupBy(F.col(column).alias("group_value")).agg(_avg_fresh().alias("avg_coverage"))
    head = top_k(groups, [F.col("avg_coverage").desc(), F.col("group_value").asc_nulls_last()], k)
    overall = rows.agg(_avg_fresh().alias("overall_avg"))
    return with_total(head, overall, "overall_avg").select(
        "rank",
        "group_value",
        "avg_coverage",
        "overall_avg",
        coverage_band(F.col("avg_coverage"), upper_at_ninety).alias("band"),
    )


def backup_trend(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Daily average coverage over the last 30 days without the latest day."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return (
        backup_rows(t, shift_days(a, -29), shift_days(a, -1))
        .groupBy("collection_day")
        .agg(_avg_fresh().alias("avg_coverage"))
        .orderBy("collection_day")
    )


ROLLUP_LEVELS = ["collection_day", "accountid", "accountname", "region", "engine", "dbinstanceidentifier"]


def backup_rollup(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Thirty-day counts and coverage by day, account, region, engine and
    instance, with per-day account subtotals and a grand total, which is there
    for a window without backups too.

    The rows are summed and counted once; subtotals and total come from those
    sums, so they weigh every row alike.
    """
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    fresh = F.col("fresh").cast("double")
    detail = (
        backup_rows(t, shift_days(a, -29), a)
        .groupBy(*ROLLUP_LEVELS)
        .agg(F.sum(fresh).alias("fresh_sum"), F.count(fresh).alias("fresh_rows"), F.count(F.lit(1)).alias("row_count"))
    )
    measures = [
        instance_count().alias("instances"),
        F.try_divide(F.sum("fresh_sum"), F.sum("fresh_rows")).alias("avg_coverage"),
        F.coalesce(F.sum("row_count"), F.lit(0).cast("long")).alias("row_count"),
    ]
    named = F.col("accountid").isNotNull() & F.col("dbinstanceidentifier").isNotNull() & F.col("region").isNotNull()
    details = detail.select(
        F.lit("detail").alias("level"),
        *ROLLUP_LEVELS,
        named.cast("long").alias("instances"),
        F.try_divide("fresh_sum", "fresh_rows").alias("avg_coverage"),
        "row_count",
    )
    accounts = detail.groupBy(*ROLLUP_LEVELS[:3]).agg(*measures).withColumn("level", F.lit("account"))
    total = detail.agg(*measures).withColumn("level", F.lit("total"))
    return details.unionByName(accounts, allowMissingColumns=True).unionByName(total, allowMissingColumns=True)


CALENDAR_KEYS = ["accountid", "accountname", "dbinstanceidentifier", "region"]


def backup_calendar(spark: SparkSession, root: str, as_of: date | str | None = None, days: int = 14) -> DataFrame:
    """Instance x day coverage as one column per day, with a total row, which
    is there for a window without backups too.

    Each instance's rows are summed and counted per day once; the means of
    instances and of the total row come from those sums.
    """
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    first = shift_days(a, -(days - 1))
    names = [f"day_{i + 1:02d}" for i in range(days)]
    parts = []
    for i, name in enumerate(names):
        fresh = F.when(F.col("collection_day") == F.lit(shift_days(first, i)), F.col("fresh").cast("double"))
        parts += [F.sum(fresh).alias(f"{name}_sum"), F.count(fresh).alias(f"{name}_rows")]
    instances = backup_rows(t, first, a).groupBy(*CALENDAR_KEYS).agg(*parts)
    total = instances.agg(*[F.sum(c).alias(c) for c in instances.columns if c not in CALENDAR_KEYS])
    means = [F.try_divide(f"{name}_sum", f"{name}_rows").alias(name) for name in names]
    return instances.select(*CALENDAR_KEYS, *means).unionByName(total.select(*means), allowMissingColumns=True)


def backup_history(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Thirty days of the chosen daily snapshot per instance, newest first."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return (
        backup_rows(t, shift_days(a, -29), a)
        .select(
            "accountid",
            "dbinstanceidentifier",
            "engine",
            "engineversion",
            "region",
            F.col("snapshot_id").alias("dbsnapshotidentifier"),
            "snapshotcreatetime",
            "snapshottype",
            "fresh",
            "collection_date",
        )
        .distinct()
        .orderBy(F.col("collection_date").desc())
    )


def month_pairs(monthly: DataFrame, key: str, measure: str, month: str = "month") -> DataFrame:
    """Per ``key``: the measure of the latest month present (``cur``) and of
    the latest earlier month present (``prev``).

    Months are ranked on the distinct months of ``monthly`` - a few dozen rows -
    and the ranks are broadcast back, so the per-key data never leaves its
    partitions except for one aggregation shuffle.
    """
    months = monthly.select(month).distinct()
    ranked = months.withColumn("month_rank", F.dense_rank().over(Window.orderBy(F.col(month).desc())))
    ranked = F.broadcast(ranked.filter(F.col("month_rank") <= 2))
    joined = monthly.join(ranked, month, "inner")
    return joined.groupBy(key).agg(
        F.max(F.when(F.col("month_rank") == 2, F.col(measure))).alias("prev"),
        F.max(F.when(F.col("month_rank") == 1, F.col(measure))).alias("cur"),
        F.max(F.when(F.col("month_rank") == 2, F.col(month))).alias("prev_month"),
        F.max(F.when(F.col("month_rank") == 1, F.col(month))).alias("cur_month"),
    )


def movers(pairs: DataFrame, key: str, top: int, bottom: int) -> DataFrame:
    """Largest rises and falls of ``(cur - prev) / abs(prev)``; keys need both
    months and a non-zero base."""
    changes = pairs.filter(
        F.col("prev").isNotNull() & F.col("cur").isNotNull() & (F.col("prev") != 0)
    ).withColumn("change", F.try_divide((F.col("cur") - F.col("prev")).cast("double"), F.abs(F.col("prev")).cast("double")))
    rises = top_k(changes.filter(F.col("change") > 0), [F.col("change").desc(), F.col(key).asc()], top)
    falls = top_k(changes.filter(F.col("change") < 0), [F.col("change").asc(), F.col(key).asc()], bottom)
    return rises.withColumn("direction", F.lit("top")).unionByName(falls.withColumn("direction", F.lit("bottom")))


def latest_months(t: FleetTables, as_of: date, count: int = 2) -> list[date]:
    """The latest ``count`` calendar months with collected rows up to ``as_of``.

    A small job over one column: it lets month-over-month reports read only
    the months they compare instead of the whole history.  With a report scope
    the months are taken from the scoped backup rows.
    """
    if t.scope is None:
        rows = instances_in_window(t.instances, None, None).filter(day_text("collection_date") <= F.lit(as_of.isoformat()))
        days = rows.select(day_date("collection_date").alias("collection_day"))
    else:
        days = backup_rows(t).filter(F.col("collection_day") <= F.lit(as_of)).select("collection_day")
    months = days.select(F.trunc("collection_day", "month").alias("month")).dropna().distinct()
    return [r.month for r in months.orderBy(F.col("month").desc()).limit(count).collect()]


def backup_movers(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Month-over-month coverage change per account name: five largest rises
    and three largest falls.

    Only the two latest months with rows are read: they are found first with
    a one-column job, then the backup rows of just those months are built.
    """
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    months = latest_months(t, a)
    first = min(months) if months else a
    last = min(a, add_months(max(months), 1) - timedelta(days=1)) if months else a
    rows = backup_rows(t, first, last).filter(F.col("collection_day") <= F.lit(a))
    monthly = rows.groupBy("accountname", F.trunc("collection_day", "month").alias("month")).agg(
        _avg_fresh().alias("coverage")
    )
    # every month with a backup row counts, including rows without an account name
    pairs = month_pairs(monthly, "accountname", "coverage").filter(F.col("accountname").isNotNull())
    return movers(pairs, "accountname", 5, 3).select(
        "direction",
        "rank",
        "accountname",
        F.col("prev").alias("prev_coverage"),
        F.col("cur").alias("cur_coverage"),
        "change",
    )


def backup_month_to_date(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Backup coverage per account name from the first of ``day``'s month to
    ``day``, against the same days of the previous month.

    Both periods come from one scan and one aggregation with conditional
    averages; accounts without rows in either period are kept with NULL.
    """
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    cur_start = d.replace(day=1)
    prev_start = months_before(cur_start, 1)
    prev_end = months_before(d, 1)
    rows = backup_rows(t, prev_start, d)
    fresh = F.col("fresh").cast("double")
    day_col = F.col("collection_day")
    in_cur = day_col.between(F.lit(cur_start), F.lit(d))
    in_prev = day_col.between(F.lit(prev_start), F.lit(prev_end))
    per_account = rows.filter(in_cur | in_prev).groupBy("accountname").agg(
        F.avg(F.when(in_prev, fresh)).alias("prev_coverage"),
        F.avg(F.when(in_cur, fresh)).alias("cur_coverage"),
    )
    change = F.try_divide(F.col("cur_coverage") - F.col("prev_coverage"), F.abs(F.col("prev_coverage")))
    return per_account.select(
        F.lit(cur_start).alias("period_start"),
        F.lit(d).alias("period_end"),
        "accountname",
        "prev_coverage",
        "cur_coverage",
        F.when(F.col("prev_coverage") != 0, change).alias("change"),
    )
