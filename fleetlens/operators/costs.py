"""Billing views: cost lines, resource usage, billing and cost summaries and
the Aurora I/O-optimization advice.

All of them read the billing line items with filters that reach the Parquet
scan (billing period start, usage start, product code), aggregate map-side
before any shuffle and join only small lookups (account names) by broadcast
when Spark measures them small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import costs as C
from fleetlens.functions.dates import add_months, month_start, months_before, shift_days, to_date_value
from fleetlens.operators.membership import cluster_instance_map

MONEY = "decimal(38,10)"


def ts_literal(day: date) -> Column:
    """Midnight UTC of ``day`` as a timestamp literal (folds to a constant and
    is pushed to the Parquet reader)."""
    return F.lit(day.isoformat()).cast("timestamp")


def summary_start(as_of: date | str) -> date:
    """First billing month the cost views keep: as_of's month minus 7 months."""
    return add_months(month_start(as_of), -7)


def recent_periods(billing: DataFrame, as_of: date | str) -> DataFrame:
    """Billing lines of the current and seven previous billing periods, without
    container-task operations (a NULL operation is kept)."""
    start = summary_start(as_of)
    period_start = F.concat(F.col("billing_period"), F.lit("-01")).try_cast("date")
    return billing.filter(
        (F.col("bill_billing_period_start_date") >= ts_literal(start))
        & (period_start >= F.lit(start))
        & C.not_container_task()
    )


def cost_lines(billing: DataFrame, account_map: DataFrame, as_of: date | str) -> DataFrame:
    """Database-service lines of the recent periods, one copy per matching
    account-map row (unmapped accounts drop out).

    Adds ``account_id``, ``account_name``, ``region`` and ``database_engine``
    (from the product map), ``payer``, ``usage_day``, ``usage_month`` and
    ``cost`` (unblended).
    """
    lines = recent_periods(billing, as_of).filter(F.col("line_item_product_code") == "AmazonRDS")
    names = account_map.select(
        F.col("account_id").alias("line_item_usage_account_id"), "account_name"
    )
    return lines.join(names, "line_item_usage_account_id", "inner").withColumns(
        {
            "account_id": F.col("line_item_usage_account_id"),
            "region": F.col("product")["region"],
            "database_engine": F.col("product")["database_engine"],
            "payer": F.col("bill_payer_account_id"),
            "usage_day": F.to_date("line_item_usage_start_date"),
            "usage_month": F.trunc(F.to_date("line_item_usage_start_date"), "month"),
            "cost": F.col("line_item_unblended_cost"),
        }
    )


def usage_months(lines: DataFrame, as_of: date | str, months: int = 3) -> DataFrame:
    """Lines whose usage month is one of the last ``months`` months up to as_of's."""
    end = month_start(as_of)
    start = add_months(end, -(months - 1))
    return lines.filter(
        (F.col("line_item_usage_start_date") >= ts_literal(start))
        & (F.col("line_item_usage_start_date") < ts_literal(add_months(end, 1)))
    )


def usage_days(lines: DataFrame, first: date, last: date) -> DataFrame:
    """Lines whose usage start day lies in [first, last]."""
    return lines.filter(
        (F.col("line_item_usage_start_date") >= ts_literal(first))
        & (F.col("line_item_usage_start_date") < ts_literal(shift_days(last, 1)))
    )


def money(col: Column) -> Column:
    return col.cast(MONEY)


# ---------------------------------------------------------------- resource usage

def resource_usage_dimensions() -> list[tuple[str, Column]]:
    """The 30 grouping columns of the resource usage view."""
    return [
        ("usage_date", F.date_trunc("day", F.col("line_item_usage_start_date"))),
        ("payer_account_id", F.col("bill_payer_account_id")),
        ("tags_json", F.lit("{}")),
        ("linked_account_id", F.col("line_item_usage_account_id")),
        ("billing_entity", F.col("bill_billing_entity")),
        ("product_name", F.col("product")["product_name"]),
        ("resource_id", F.col("line_item_resource_id")),
        ("product_code", F.col("line_item_product_code")),
        ("operation", F.col("line_item_operation")),
        ("charge_type", F.col("line_item_line_item_type")),
        ("usage_type", F.col("line_item_usage_type")),
        ("pricing_unit", F.col("pricing_unit")),
        ("region", F.col("product")["region"]),
        ("item_description", F.col("line_item_line_item_description")),
        ("legal_entity", F.col("line_item_legal_entity")),
        ("pricing_term", F.col("pricing_term")),
        ("database_engine", F.col("product")["database_engine"]),
        ("product_deployment_option", F.col("product")["deployment_option"]),
        ("product_from_location", F.col("product_from_location")),
        ("product_group", F.col("product")["group"]),
        ("instance_type", F.col("product_instance_type")),
        ("instance_type_family", F.col("product")["instance_type_family"]),
        ("platform", F.col("product")["operating_system"]),
        ("product_family", F.col("product_product_family")),
        ("service", F.col("product_servicecode")),
        ("product_storage", F.col("product")["storage"]),
        ("product_to_location", F.col("product_to_location")),
        ("product_volume_api_name", F.col("product")["volume_api_name"]),
        ("reservation_a_r_n", F.col("reservation_reservation_a_r_n")),
        ("savings_plan_a_r_n", F.col("savings_plan_savings_plan_a_r_n")),
    ]


def resource_usage(billing: DataFrame, as_of: date | str) -> DataFrame:
    """Daily usage and cost per resource over the last 30 days."""
    since = shift_days(as_of, -30)
    lines = billing.filter(
        (F.col("line_item_usage_start_date") >= ts_literal(since))
        & (F.col("line_item_resource_id") != "")
        & C.not_container_task()
    )
    dims = [expr.alias(name) for name, expr in resource_usage_dimensions()]
    return lines.groupBy(*dims).agg(
        money(F.sum("savings_plan_savings_plan_effective_cost")).alias("savings_plan_effective_cost"),
        money(F.sum("reservation_effective_cost")).alias("reservation_effective_cost"),
        money(F.sum("line_item_usage_amount")).alias("usage_quantity"),
        money(F.sum("line_item_unblended_cost")).alias("unblended_cost"),
    )


# ---------------------------------------------------------------- billing summary


def adaptive_usage_date(as_of: date | str) -> Column:
    """Usage day for the current and three previous months, month before that."""
    cutoff = add_months(month_start(as_of), -3)
    start = F.col("line_item_usage_start_date")
    return F.when(
        F.date_trunc("month", start) >= ts_literal(cutoff), F.date_trunc("day", start)
    ).otherwise(F.date_trunc("month", start))


def summary_dimensions(as_of: date | str) -> list[Column]:
    product = F.col("product")
    return [
        F.split_part(F.col("billing_period"), F.lit("-"), F.lit(1)).alias("year"),
        F.split_part(F.col("billing_period"), F.lit("-"), F.lit(2)).alias("month"),
        F.lit("{}").alias("tags_json"),
        F.col("bill_billing_period_start_date").alias("billing_period"),
        adaptive_usage_date(as_of).alias("usage_date"),
        F.col("bill_payer_account_id").alias("payer_account_id"),
        F.col("line_item_usage_account_id").alias("linked_account_id"),
        F.col("bill_invoice_id").alias("invoice_id"),
        F.col("line_item_line_item_type").alias("charge_type"),
        C.charge_category().alias("charge_category"),
        C.purchase_option().alias("purchase_option"),
        C.commitment_arn().alias("ri_sp_arn"),
        F.col("line_item_product_code").alias("product_code"),
        product["product_name"].alias("product_name"),
        C.service_name().alias("service"),
        F.col("product_product_family").alias("product_family"),
        F.col("line_item_usage_type").alias("usage_type"),
        F.col("line_item_operation").alias("operation"),
        F.col("line_item_line_item_description").alias("item_description"),
        F.col("line_item_availability_zone").alias("availability_zone"),
        product["region"].alias("region"),
        C.instance_type_family().alias("instance_type_family"),
        C.instance_type().alias("instance_type"),
        C.platform().alias("platform"),
        product["tenancy"].alias("tenancy"),
        product["physical_processor"].alias("processor"),
        product["processor_features"].alias("processor_features"),
        product["database_engine"].alias("database_engine"),
        product["group"].alias("product_group"),
        F.col("product_from_location").alias("product_from_location"),
        F.col("product_to_location").alias("product_to_location"),
        product["current_generation"].alias("current_generation"),
        F.col("line_item_legal_entity").alias("legal_entity"),
        F.col("bill_billing_entity").alias("billing_entity"),
        F.col("pricing_unit").alias("pricing_unit"),
    ]


#: Relative standard deviation of approximate resource counts.  2% keeps
#: nearly every estimate within 5% of the exact count; small counts are
#: essentially exact.
RESOURCE_COUNT_RSD = 0.02


def resource_count(exact: bool) -> Column:
    """Distinct billed resources of a group; approximate (HyperLogLog++)
    unless ``exact``."""
    if exact:
        return F.count_distinct("line_item_resource_id")
    return F.approx_count_distinct("line_item_resource_id", RESOURCE_COUNT_RSD)


def summary_measures(exact_resource_count: bool = True, with_resource_count: bool = True) -> list[Column]:
    """The billing summary's measures; the resource count can be left out
    where nothing reads it."""
    counted = [resource_count(exact_resource_count).alias("resource_id_count")] if with_resource_count else []
    return counted + [
        money(F.sum(C.running_usage_amount())).alias("usage_quantity"),
        money(F.sum("line_item_unblended_cost")).alias("unblended_cost"),
        money(F.sum(C.amortized_cost())).alias("amortized_cost"),
        money(F.sum(C.commitment_trueup())).alias("ri_sp_trueup"),
        money(F.sum(C.upfront_fees())).alias("ri_sp_upfront_fees"),
        money(F.sum(C.public_cost())).alias("public_cost"),
    ]


#: Dimensions of the billing summary that tell one charge from the next.  The
#: others say what was billed, in texts that many lines have in common.
CHARGE_DIMENSIONS = (
    "year",
    "month",
    "billing_period",
    "usage_date",
    "payer_account_id",
    "linked_account_id",
    "invoice_id",
    "availability_zone",
    "purchase_option",
    "ri_sp_arn",
)


def summed_up(lines: DataFrame, as_of: date | str, measures: list[Column]) -> DataFrame:
    """``measures`` of ``lines`` by the billing summary's dimensions.

    A task that reads the bill holds a sum for nearly every line.  The texts that
    say what was billed would take most of its memory, though there are few
    combinations of them: a price list, which does not grow with usage.  So the
    sums are kept by a 128-bit hash of these texts, and the texts are added at
    the end.
    """
    names = lines.select(*summary_dimensions(as_of)).columns
    texts = [name for name in names if name not in CHARGE_DIMENSIONS]
    # a hash passes over nulls, so it is told where they are
    hashed = [part for name in texts for part in (F.col(name), F.col(name).isNull())]
    keys = {f"billed_{seed}": F.xxhash64(F.lit(seed), *hashed) for seed in (1, 2)}
    rows = lines.select(*summary_dimensions(as_of), *[c for c in lines.columns if c not in names]).withColumns(keys)
    billed = rows.select(*keys, *texts).distinct()
    sums = rows.groupBy(*CHARGE_DIMENSIONS, *keys).agg(*measures)
    measured = sums.columns[len(CHARGE_DIMENSIONS) + len(keys) :]
    return sums.join(F.broadcast(billed), list(keys)).select(*names, *measured)


def billing_summary(billing: DataFrame, as_of: date | str, exact_resource_count: bool = True) -> DataFrame:
    """All-product summary of the current and seven previous billing months at
    adaptive grain, with charge category, purchase option and amortized
    measures (35 dimensions, 7 measures).

    Groups are fine-grained (a usage day per resource line), so the resource
    count is exact by default: Spark counts distinct values with one extra
    aggregation level, which here is cheaper than a sketch buffer per group.
    """
    return summed_up(recent_periods(billing, as_of), as_of, summary_measures(exact_resource_count))


def resource_lists(lines: DataFrame, as_of: date | str) -> DataFrame:
    """Sorted distinct non-empty resource ids per (account, day, region,
    usage type) for usage in the last 30 days."""
    since = shift_days(as_of, -30)
    recent = lines.filter(
        (F.col("line_item_usage_start_date") >= ts_literal(since)) & (F.col("line_item_resource_id") != "")
    )
    return recent.groupBy(
        F.col("line_item_usage_account_id").alias("linked_account_id"),
        F.date_trunc("day", F.col("line_item_usage_start_date")).alias("usage_date"),
        F.col("product")["region"].alias("region"),
        F.col("line_item_usage_type").alias("usage_type"),
    ).agg(F.array_join(F.array_sort(F.collect_set("line_item_resource_id")), ", ").alias("resource_ids"))


COST_SUMMARY_COLUMNS = [
    "account_id",
    "account_name",
    "payer_account_id",
    "billing_period",
    "usage_date",
    "resource_id",
    "product_code",
    "service",
    "product_name",
    "product_family",
    "region",
    "availability_zone",
    "instance_type_family",
    "instance_type",
    "processor",
    "processor_features",
    "current_generation",
    "platform",
    "database_engine",
    "usage_type",
    "operation",
    "charge_type",
    "charge_category",
    "purchase_option",
    "pricing_unit",
    "usage_quantity",
    "unblended_cost",
    "amortized_cost",
    "public_cost",
    "ri_sp_arn",
    "ri_sp_upfront_fees",
    "ri_sp_trueup",
    "year",
    "month",
]


def cost_summary(billing: DataFrame, account_map: DataFrame, as_of: date | str) -> DataFrame:
    """Database-service rows of the billing summary with the mapped account
    name and the resource ids used that day (34 columns).

    The summary is aggregated before the account join, so the join sees one
    row per summary group rather than per line item.
    """
    rds = recent_periods(billing, as_of).filter(F.col("line_item_product_code") == "AmazonRDS")
    summary = summed_up(rds, as_of, summary_measures(with_resource_count=False))
    names = account_map.select(F.col("account_id").alias("linked_account_id"), "account_id", "account_name")
    lists = resource_lists(rds, as_of)
    joined = summary.join(names, "linked_account_id", "inner").join(
        lists, ["linked_account_id", "usage_date", "region", "usage_type"], "left"
    )
    return joined.withColumnRenamed("resource_ids", "resource_id").select(*COST_SUMMARY_COLUMNS)


# ---------------------------------------------------------------- I/O optimization


def usage_type_categories(billing: DataFrame) -> DataFrame:
    """Cost category of each usage type and kind and name of each resource id."""
    return (
        billing.select("line_item_usage_type", "line_item_resource_id")
        .distinct()
        .select(
            "line_item_usage_type",
            "line_item_resource_id",
            C.cost_category().alias("cost_category"),
            C.resource_type().alias("resource_type"),
            C.extracted_name().alias("extracted_name"),
        )
    )


def io_optimization(
    billing: DataFrame, clusters: DataFrame, instances: DataFrame, as_of: date | str
) -> DataFrame:
    """Monthly Aurora cost split per cluster with I/O share, estimated savings
    and an I/O-optimized storage recommendation."""
    six_months_back = months_before(to_date_value(as_of), 6)
    lines = billing.filter(
        (F.col("line_item_product_code") == "AmazonRDS")
        & (
            F.coalesce(F.col("product")["database_engine"].contains("Aurora"), F.lit(False))
            | F.col("line_item_usage_type").contains("Aurora")
        )
        & F.col("line_item_line_item_type").isin(*C.RUNNING_USAGE_TYPES)
        & (F.col("line_item_usage_start_date") >= ts_literal(six_months_back))
    ).select(
        F.col("bill_payer_account_id").alias("payer_account_id"),
        F.col("line_item_usage_account_id").alias("account_id"),
        F.col("line_item_usage_account_name").alias("account_name"),
        F.col("product_region_code").alias("region"),
        F.col("product")["database_engine"].alias("bill_engine"),
        F.date_trunc("month", F.col("line_item_usage_start_date")).alias("usage_month"),
        C.cost_category().alias("cost_category"),
        C.resource_type().alias("resource_type"),
        C.extracted_name().alias("extracted_name"),
        F.col("line_item_unblended_cost").alias("unblended_cost"),
    )
    cmap = cluster_instance_map(clusters, instances)
    cluster_side = (
        cmap.select(
            F.col("accountid").alias("account_id"),
            "region",
            F.col("dbclusterresourceid").alias("match_name"),
            F.col("dbclusteridentifier").alias("matched_cluster"),
            F.col("engine").alias("map_engine"),
        )
        .distinct()
        .withColumn("resource_type", F.lit("cluster"))
    )
    instance_side = (
        cmap.select(
            F.col("accountid").alias("account_id"),
            "region",
            F.col("dbinstanceidentifier").alias("match_name"),
            F.col("dbclusteridentifier").alias("matched_cluster"),
            F.col("engine").alias("map_engine"),
        )
        .distinct()
        .withColumn("resource_type", F.lit("instance"))
    )
    lookup = cluster_side.unionByName(instance_side)
    keyed = lines.filter(F.col("resource_type").isin("cluster", "instance")).withColumn(
        "match_name",
        F.when(F.col("resource_type") == "cluster", F.lower("extracted_name")).otherwise(F.col("extracted_name")),
    )
    matched = keyed.join(lookup, ["resource_type", "match_name", "account_id", "region"], "inner").withColumns(
        {
            "database_engine": F.coalesce("map_engine", "bill_engine"),
            "dbclusteridentifier": F.col("matched_cluster"),
        }
    )

    def part(category: str) -> Column:
        zero = F.lit(0).cast("decimal(24,10)")
        return money(F.sum(F.when(F.col("cost_category") == category, F.col("unblended_cost")).otherwise(zero)))

    keys = ["usage_month", "payer_account_id", "account_id", "account_name", "region", "database_engine", "dbclusteridentifier"]
    agg = matched.groupBy(*keys).agg(
        F.array_join(
            F.array_sort(F.collect_set(F.when(F.col("resource_type") == "instance", F.col("extracted_name")))), ", "
        ).alias("dbinstanceidentifiers"),
        part("compute").alias("compute_cost"),
        part("io").alias("io_cost"),
        part("storage").alias("storage_cost"),
        part("other").alias("other_cost"),
        money(F.sum("unblended_cost")).alias("total_cost"),
    ).filter(F.col("compute_cost") > 0)
    compute, io, storage = (F.col(c).cast("double") for c in ("compute_cost", "io_cost", "storage_cost"))
    share = F.try_divide(io, compute + io + storage) * 100
    recommendation = (
        F.when(share > 25, F.lit("Aurora IO Optimized - Recommended"))
        .when(share > 15, F.lit("Aurora IO Optimized - Review"))
        .otherwise(F.lit("Aurora IO Optimized - Not Recommended"))
    )
    return agg.select(
        *keys[:7],
        "dbinstanceidentifiers",
        "compute_cost",
        "io_cost",
        "storage_cost",
        "other_cost",
        "total_cost",
        F.round(share, 2).alias("io_pct"),
        F.round(io - compute * 0.3 - storage * 1.25, 2).alias("estimated_savings"),
        recommendation.alias("recommendation"),
    ).select(
        "usage_month",
        "payer_account_id",
        "account_id",
        "account_name",
        "region",
        "database_engine",
        "dbclusteridentifier",
        "dbinstanceidentifiers",
        "compute_cost",
        "io_cost",
        "storage_cost",
        "other_cost",
        "total_cost",
        "io_pct",
        "estimated_savings",
        "recommendation",
    )
