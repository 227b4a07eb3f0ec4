"""Billing views and spend reports.

Spend reports read *cost lines*: database-service billing lines of the last
eight billing periods, without container-task operations, copied once per
matching account-map row.  Period and usage-date windows are timestamp ranges
that reach the Parquet scan; every report aggregates map-side before its one
shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions import costs as C
from fleetlens.functions.dates import add_months, month_start, shift_days
from fleetlens.operators import costs as O
from fleetlens.operators.filters import BILLING_COLUMNS, COST_COLUMNS, filter_list, filter_scope
from fleetlens.plans.backup_reports import month_pairs, movers
from fleetlens.plans.common import resolve, top_k
from fleetlens.sources.tables import FleetTables

money = O.money


def _cost_lines(t: FleetTables, as_of: date) -> DataFrame:
    return filter_scope(O.cost_lines(t.billing_items, t.account_map, as_of), t.scope, COST_COLUMNS)


def _recent_lines(t: FleetTables, as_of: date) -> DataFrame:
    """All-product lines of the recent billing periods, within the scope."""
    return O.recent_periods(_scoped_lines(t), as_of)


def _scoped_lines(t: FleetTables) -> DataFrame:
    """All billing lines within the scope."""
    return filter_scope(t.billing_items, t.scope, BILLING_COLUMNS)


# ------------------------------------------------------------------ views


def billing_ingest(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Billing lines of the periods the cost views need, with the product
    engine read from the product map."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return _recent_lines(t, a).select(
        "billing_period",
        "line_item_usage_account_id",
        "line_item_line_item_type",
        "line_item_usage_type",
        "line_item_resource_id",
        "line_item_unblended_cost",
        F.col("product")["database_engine"].alias("product_engine"),
    )


def resource_usage_view(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Daily usage and cost per billed resource over the last 30 days."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return O.resource_usage(_scoped_lines(t), a)


def billing_summary_view(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """All-product billing summary of the recent billing periods at adaptive grain."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return O.billing_summary(_scoped_lines(t), a)


def cost_summary_view(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Database-service rows of the billing summary with account names and the resources used that day."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    if t.scope is None:
        return O.cost_summary(t.billing_items, t.account_map, a)
    lines = filter_scope(t.billing_items, t.scope.without_names(), BILLING_COLUMNS)
    return O.cost_summary(lines, filter_list(t.account_map, "account_name", t.scope.account_names), a)


def usage_type_categories(spark: SparkSession, root: str) -> DataFrame:
    """Cost category of each billed usage type and the kind and name of each billed resource."""
    return O.usage_type_categories(_scoped_lines(FleetTables.of(spark, root)))


# ------------------------------------------------------------------ all-product summaries


def amortized_spend(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Unblended, amortized, true-up, upfront-fee and public cost per billing
    period, payer and usage account."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return _recent_lines(t, a).groupBy(
        "billing_period", "bill_payer_account_id", "line_item_usage_account_id"
    ).agg(
        money(F.sum("line_item_unblended_cost")).alias("unblended_cost"),
        money(F.sum(C.amortized_cost())).alias("amortized_cost"),
        money(F.sum(C.commitment_trueup())).alias("ri_sp_trueup"),
        money(F.sum(C.upfront_fees())).alias("ri_sp_upfront_fees"),
        money(F.sum(C.public_cost())).alias("public_cost"),
    )


def purchase_option_mix(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Spend and running usage per billing period, purchase option and charge category."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return _recent_lines(t, a).groupBy(
        "billing_period", C.purchase_option().alias("purchase_option"), C.charge_category().alias("charge_category")
    ).agg(
        money(F.sum("line_item_unblended_cost")).alias("cost"),
        money(F.sum(C.running_usage_amount())).alias("quantity"),
    )


def adaptive_grain_spend(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Cost per usage account by day for recent months and by month before."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return _recent_lines(t, a).groupBy(
        F.to_date(O.adaptive_usage_date(a)).alias("usage_date"), "line_item_usage_account_id"
    ).agg(money(F.sum("line_item_unblended_cost")).alias("cost"))


def approx_resource_counts(
    spark: SparkSession, root: str, as_of: date | str | None = None, exact: bool = True
) -> DataFrame:
    """Distinct billed resources per period, account, product and usage type.

    Counts are exact by default: Spark aggregates distinct values in two
    levels (first by group and resource id, spread over all partitions, then
    per group), so even a hot account's group is never gathered in one task.
    ``exact=False`` uses a HyperLogLog++ sketch instead, for very large
    cardinalities where small relative errors are acceptable; hash collisions
    make it unsuitable for small groups that must be within a few percent.
    """
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return _recent_lines(t, a).groupBy(
        "billing_period", "line_item_usage_account_id", "line_item_product_code", "line_item_usage_type"
    ).agg(O.resource_count(exact).alias("resource_id_count"))


# ------------------------------------------------------------------ spend sheet


def spend_kpis(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Total, storage, backup and instance spend of the last complete billing
    month against the month before (one global aggregation, then unpivot)."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    cur = add_months(month_start(a), -1).strftime("%Y-%m")
    prev = add_months(month_start(a), -2).strftime("%Y-%m")
    lines = _cost_lines(t, a).filter(F.col("billing_period").isin(cur, prev))
    usage = F.col("line_item_usage_type")
    categories = {
        "total": F.lit(True),
        "storage": usage.contains("Storage"),
        "backup": usage.contains("Backup"),
        "instance": usage.contains("InstanceUsage"),
    }
    zero = F.lit(0).cast(O.MONEY)
    sums = []
    for name, cond in categories.items():
        for period, label in ((prev, "prev"), (cur, "cur")):
            hit = F.coalesce(cond, F.lit(False)) & (F.col("billing_period") == period)
            sums.append(F.coalesce(money(F.sum(F.when(hit, F.col("cost")))), zero).alias(f"{name}_{label}"))
    totals = lines.agg(*sums)
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("category"), F.col(f"{n}_prev").alias("prev_cost"), F.col(f"{n}_cur").alias("cur_cost"))
                    for n in categories
                ]
            )
        ).alias("k")
    ).select("k.*")
    change = F.when(
        F.col("prev_cost") != 0,
        F.try_divide((F.col("cur_cost") - F.col("prev_cost")).cast("double"), F.abs(F.col("prev_cost")).cast("double")),
    )
    return stacked.withColumn("change", change)


SPEND_GROUPS = {
    "engine": "database_engine",
    "payer": "payer",
    "account": "account_name",
    "region": "region",
}


def _window_lines(t: FleetTables, a: date) -> DataFrame:
    return O.usage_months(_cost_lines(t, a), a, 3)


def top_spender(spark: SparkSession, root: str, by: str = "region", as_of: date | str | None = None) -> DataFrame:
    """Costliest region, engine or account name in the latest usage month of
    the last three months."""
    column = SPEND_GROUPS[by]
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    monthly = _window_lines(t, a).groupBy("usage_month", F.col(column).alias("group_value")).agg(
        money(F.sum("cost")).alias("cost")
    )
    latest = monthly.select("usage_month").distinct().orderBy(F.col("usage_month").desc()).limit(1)
    in_latest = monthly.join(F.broadcast(latest), "usage_month", "left_semi")
    best = top_k(in_latest, [F.col("cost").desc(), F.col("group_value").asc_nulls_last()], 1)
    return best.select("usage_month", "group_value", "cost")


def monthly_spend(spark: SparkSession, root: str, by: str = "engine", as_of: date | str | None = None) -> DataFrame:
    """Unblended database cost per usage month over the last three months by engine, payer, account or region."""
    column = SPEND_GROUPS[by]
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return _window_lines(t, a).groupBy("usage_month", F.col(column).alias("group_value")).agg(
        money(F.sum("cost")).alias("cost")
    )


def engine_spend_share(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Each engine's cost over the last three months and its share of the total.

    The total is a window over the per-engine rows (one row per engine)."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    engines = _window_lines(t, a).groupBy("database_engine").agg(money(F.sum("cost")).alias("cost"))
    total = F.sum("cost").over(Window.partitionBy())
    share = F.try_divide(F.col("cost").cast("double") * 100.0, total.cast("double"))
    return engines.withColumn("share_pct", F.when(total != 0, share)).orderBy(F.col("cost").desc())


SPEND_ROLLUP = ["payer", "usage_month", "region", "account_id", "account_name"]


def spend_rollup(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Cost by payer, month, region and account with per-month subtotals and
    a grand total, which is there for a window without lines too.

    The lines are summed once; subtotals and total are sums of those sums.
    """
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    detail = _window_lines(t, a).groupBy(*SPEND_ROLLUP).agg(F.sum("cost").alias("cost"))
    months = detail.groupBy(*SPEND_ROLLUP[:2]).agg(F.sum("cost").alias("cost"))
    levels = [("detail", detail), ("month", months), ("total", detail.agg(F.sum("cost").alias("cost")))]
    rows = [df.select(F.lit(level).alias("level"), *[k for k in SPEND_ROLLUP if k in df.columns], money(F.col("cost")).alias("cost")) for level, df in levels]
    return rows[0].unionByName(rows[1], allowMissingColumns=True).unionByName(rows[2], allowMissingColumns=True)


def spend_movers(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Month-over-month spend change per account name: five largest rises and
    five largest falls."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    monthly = _window_lines(t, a).groupBy("account_name", F.col("usage_month").alias("month")).agg(
        money(F.sum("cost")).alias("cost")
    )
    pairs = month_pairs(monthly, "account_name", "cost").filter(F.col("account_name").isNotNull())
    return movers(pairs, "account_name", 5, 5).select(
        "direction",
        "rank",
        "account_name",
        money(F.col("prev")).alias("prev_cost"),
        money(F.col("cur")).alias("cur_cost"),
        "change",
    )


def extended_support_spend(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Extended-support charges and usage per usage month, engine, payer and account over the last three months."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    lines = _window_lines(t, a).filter(F.col("line_item_usage_type").contains("Extended"))
    return lines.groupBy("usage_month", "database_engine", "payer", "account_id", "account_name").agg(
        money(F.sum("cost")).alias("cost"), money(F.sum("line_item_usage_amount")).alias("usage")
    )


def backup_storage_spend(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Backup storage charges per usage month, region and engine over the last three months."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    lines = _window_lines(t, a).filter(F.col("line_item_usage_type").contains("Backup"))
    return lines.groupBy("usage_month", "region", "database_engine").agg(money(F.sum("cost")).alias("cost"))


def _daily_with_resources(t: FleetTables, a: date) -> DataFrame:
    """Database-service lines of the last three usage months summed per day,
    account, payer, engine, region and usage type, with the day's resource
    list (last 30 days only) and the mapped account names.

    Lines are summed per day before the resource lists and account names are
    joined, so both joins see summary rows, not line items.
    """
    rds = O.recent_periods(t.billing_items, a).filter(F.col("line_item_product_code") == "AmazonRDS")
    window = O.usage_months(rds, a, 3)
    daily = window.groupBy(
        F.trunc(F.to_date("line_item_usage_start_date"), "month").alias("usage_month"),
        F.date_trunc("day", F.col("line_item_usage_start_date")).alias("usage_date"),
        F.col("bill_payer_account_id").alias("payer"),
        F.col("line_item_usage_account_id").alias("linked_account_id"),
        F.col("product")["database_engine"].alias("database_engine"),
        F.col("product")["region"].alias("region"),
        F.col("line_item_usage_type").alias("usage_type"),
    ).agg(money(F.sum(C.running_usage_amount())).alias("quantity"), money(F.sum("line_item_unblended_cost")).alias("cost"))
    lists = O.resource_lists(rds, a)
    names = t.account_map.select(F.col("account_id").alias("linked_account_id"), "account_id", "account_name")
    joined = daily.join(lists, ["linked_account_id", "usage_date", "region", "usage_type"], "left").join(
        names, "linked_account_id", "inner"
    )
    return filter_scope(joined, t.scope, COST_COLUMNS)


def usage_details(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Usage quantity and cost per month, account, engine, region, usage type
    and the resources used that day (last 30 days only)."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return _daily_with_resources(t, a).groupBy(
        "usage_month",
        "payer",
        "account_id",
        "account_name",
        "database_engine",
        "region",
        "resource_ids",
        F.col("usage_type").alias("line_item_usage_type"),
    ).agg(money(F.sum("quantity")).alias("quantity"), money(F.sum("cost")).alias("cost"))


def extended_support_lines(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Extended-support charges per usage day, account, payer, engine, region,
    resources and usage type over the last three months, newest first."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    lines = _daily_with_resources(t, a).filter(F.col("usage_type").contains("Extended"))
    return (
        lines.groupBy(
            F.to_date("usage_date").alias("usage_day"),
            "account_id",
            "account_name",
            "payer",
            "database_engine",
            "region",
            "resource_ids",
            F.col("usage_type").alias("line_item_usage_type"),
        )
        .agg(money(F.sum("cost")).alias("cost"))
        .orderBy(F.col("usage_day").desc())
    )


def extended_support_by_period(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Extended-support charges per billing period over the recent periods."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    lines = _cost_lines(t, a).filter(F.col("line_item_usage_type").contains("Extended"))
    return lines.groupBy("billing_period").agg(money(F.sum("cost")).alias("cost")).orderBy("billing_period")


def instance_unit_costs(spark: SparkSession, root: str, as_of: date | str | None = None, keep_types: int | None = 2500) -> DataFrame:
    """Instance cost, cost per usage hour and vCPU size by instance type and
    billing month; only the ``keep_types`` costliest instance types are kept, all if it is None."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    lines = _window_lines(t, a).filter(F.col("line_item_usage_type").contains("InstanceUsage"))
    rows = lines.groupBy("product_instance_type", "billing_period").agg(
        money(F.sum("cost")).alias("cost"),
        money(F.sum(C.running_usage_amount())).alias("quantity"),
        F.avg(C.instance_vcpus().cast("double")).alias("avg_vcpus"),
    )
    if keep_types is not None:
        per_type = rows.groupBy("product_instance_type").agg(F.sum("cost").alias("type_cost"))
        kept = per_type.orderBy(F.col("type_cost").desc(), F.col("product_instance_type").asc_nulls_last()).limit(keep_types)
        rows = rows.join(F.broadcast(kept.select("product_instance_type")), rows["product_instance_type"].eqNullSafe(kept["product_instance_type"]), "left_semi")
    cost_per_hour = F.when(F.col("quantity") != 0, F.try_divide(F.col("cost").cast("double"), F.col("quantity").cast("double")))
    return rows.select("product_instance_type", "billing_period", "cost", "quantity", cost_per_hour.alias("cost_per_hour"), "avg_vcpus")


def top_usage_types(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Database cost per usage type over the last 30 days, costliest first."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    lines = O.usage_days(_cost_lines(t, a), shift_days(a, -29), a)
    return (
        lines.groupBy("line_item_usage_type")
        .agg(money(F.sum("cost")).alias("cost"), F.count("database_engine").alias("engine_rows"))
        .orderBy(F.col("cost").desc(), "line_item_usage_type")
    )


def cost_dimension(dimension: str) -> Column:
    """Grouping column of the cost dimension switch; unknown names give 'Other'."""
    columns = {
        "account": F.col("account_name"),
        "region": F.col("product")["region"],
        "engine": F.col("product")["database_engine"],
        "class": F.col("product_instance_type"),
    }
    return columns.get(dimension, F.lit("Other"))


def daily_amortized_spend(spark: SparkSession, root: str, dimension: str = "account", as_of: date | str | None = None) -> DataFrame:
    """Amortized database cost per day over the last 30 days by account, region, engine or class."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    lines = O.usage_days(_cost_lines(t, a), shift_days(a, -29), a)
    return (
        lines.groupBy("usage_day", cost_dimension(dimension).alias("dimension_value"))
        .agg(money(F.sum(C.amortized_cost())).alias("amortized_cost"))
        .orderBy("usage_day")
    )


def average_daily_spend(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Average daily cost of each of the two last complete months, flagging
    the months at or above the midpoint of the two averages."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    start = add_months(month_start(a), -2)
    lines = O.usage_days(_cost_lines(t, a), start, shift_days(month_start(a), -1))
    months = lines.groupBy("usage_month").agg(
        money(F.sum("cost")).alias("cost"), F.count_distinct("usage_day").alias("days")
    )
    daily_avg = F.try_divide(F.col("cost").cast("double"), F.col("days").cast("double"))
    both = Window.partitionBy()
    return (
        months.withColumn("daily_avg", F.when(F.col("days") > 0, daily_avg))
        .withColumn("high", F.col("daily_avg") >= (F.min("daily_avg").over(both) + F.max("daily_avg").over(both)) / 2)
        .orderBy(F.col("usage_month").desc())
    )
