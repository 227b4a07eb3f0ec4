"""Billing line classifiers and cost measures as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Line item types that are running usage: they add to usage quantity.
RUNNING_USAGE_TYPES = ("Usage", "DiscountedUsage", "SavingsPlanCoveredUsage")

#: Operations of container tasks that the cost views leave out.
CONTAINER_TASK_OPERATIONS = ("EKSPod-EC2", "ECSTask-EC2")

#: Usage-type prefixes of compute charges; each may appear at the start of the
#: usage type or after a '-' (region prefix), followed by any tail.
COMPUTE_PREFIXES = (
    "InstanceUsage:",
    "AlwaysOnUsage:",
    "BoxUsage:",
    "DedicatedUsage:",
    "HighUsage:",
    "MirrorUsage:",
    "Multi-AZUsage:",
    "SpotUsage:",
    "InstanceUsageIOOptimized:",
)

#: Usage-type endings of serverless compute charges.
SERVERLESS_COMPUTE_SUFFIXES = ("Aurora:ServerlessV2Usage", "Aurora:ServerlessV2IOOptimizedUsage")

#: Size word in a usage type -> vCPUs; the first word the usage type contains
#: wins, in this order, so 'large' is found before any 'xlarge'.
VCPU_SIZES = (
    ("micro", 1),
    ("small", 2),
    ("medium", 2),
    ("large", 2),
    ("xlarge", 4),
    ("2xlarge", 8),
    ("3xlarge", 12),
    ("4xlarge", 16),
    ("6xlarge", 24),
    ("8xlarge", 32),
    ("12xlarge", 48),
    ("16xlarge", 64),
    ("24xlarge", 96),
    ("32xlarge", 128),
    ("48xlarge", 192),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _whole_or_suffix(usage_type: Column, name: str) -> Column:
    return (usage_type == name) | usage_type.endswith("-" + name)


def _at_start_or_after_dash(usage_type: Column, prefix: str) -> Column:
    return usage_type.startswith(prefix) | usage_type.contains("-" + prefix)


def cost_category(usage_type: str | Column = "line_item_usage_type") -> Column:
    """'io', 'storage', 'compute' or 'other' for an Aurora usage type (first rule wins)."""
    u = _col(usage_type)
    compute = F.lit(False)
    for prefix in COMPUTE_PREFIXES:
        compute = compute | _at_start_or_after_dash(u, prefix)
    for suffix in SERVERLESS_COMPUTE_SUFFIXES:
        compute = compute | u.endswith(suffix)
    return (
        F.when(_is_true(_whole_or_suffix(u, "Aurora:StorageIOUsage")), F.lit("io"))
        .when(_is_true(_whole_or_suffix(u, "Aurora:StorageUsage")), F.lit("storage"))
        .when(_is_true(compute), F.lit("compute"))
        .when(_is_true(_whole_or_suffix(u, "Aurora:IO-OptimizedStorageUsage")), F.lit("storage"))
        .otherwise(F.lit("other"))
    )


def resource_type(resource_id: str | Column = "line_item_resource_id") -> Column:
    """Kind of a billed resource id: 'snapshot', 'cluster', 'instance' or 'unknown'."""
    r = _col(resource_id)
    return (
        F.when(_is_true(r.like("arn:aws:rds:%:cluster-snapshot:%")), F.lit("snapshot"))
        .when(_is_true(r.like("arn:aws:rds:%:cluster:%")), F.lit("cluster"))
        .when(_is_true(r.like("arn:aws:rds:%:db:%")), F.lit("instance"))
        .otherwise(F.lit("unknown"))
    )


def extracted_name(resource_id: str | Column = "line_item_resource_id") -> Column:
    """What follows ':cluster:' or ':db:' in the id of a cluster or instance, else the whole id."""
    r = _col(resource_id)
    kind = resource_type(r)
    return (
        F.when(kind == "cluster", F.split(r, ":cluster:", 2)[1])
        .when(kind == "instance", F.split(r, ":db:", 2)[1])
        .otherwise(r)
    )


def _type_is(name: str) -> Column:
    return F.col("line_item_line_item_type") == name


def _has_reservation() -> Column:
    return _is_true(F.col("reservation_reservation_a_r_n") != "")


def amortized_cost() -> Column:
    """Cost of a line with commitments spread over the period they cover."""
    zero = F.lit(0).cast("decimal(24,10)")
    return (
        F.when(_type_is("SavingsPlanCoveredUsage"), F.col("savings_plan_savings_plan_effective_cost"))
        .when(
            _type_is("SavingsPlanRecurringFee"),
            F.col("savings_plan_total_commitment_to_date") - F.col("savings_plan_used_commitment"),
        )
        .when(_type_is("SavingsPlanNegation"), zero)
        .when(_type_is("SavingsPlanUpfrontFee"), zero)
        .when(_type_is("DiscountedUsage"), F.col("reservation_effective_cost"))
        .when(
            _type_is("RIFee"),
            F.col("reservation_unused_amortized_upfront_fee_for_billing_period")
            + F.col("reservation_unused_recurring_fee"),
        )
        .when(_type_is("Fee") & _has_reservation(), zero)
        .when(_type_is("Refund") & (F.col("line_item_product_code") == "ComputeSavingsPlans"), zero)
        .otherwise(F.col("line_item_unblended_cost"))
    )


def commitment_trueup() -> Column:
    zero = F.lit(0).cast("decimal(24,10)")
    return (
        F.when(_type_is("SavingsPlanRecurringFee"), -F.col("savings_plan_amortized_upfront_commitment_for_billing_period"))
        .when(_type_is("RIFee"), -F.col("reservation_amortized_upfront_fee_for_billing_period"))
        .otherwise(zero)
    )


def upfront_fees() -> Column:
    zero = F.lit(0).cast("decimal(24,10)")
    return (
        F.when(_type_is("SavingsPlanUpfrontFee"), F.col("line_item_unblended_cost"))
        .when(_type_is("Fee") & _has_reservation(), F.col("line_item_unblended_cost"))
        .otherwise(zero)
    )


def public_cost() -> Column:
    zero = F.lit(0).cast("decimal(24,10)")
    return F.when(_is_true(F.col("line_item_line_item_type") != "SavingsPlanNegation"), F.col("pricing_public_on_demand_cost")).otherwise(zero)


def charge_category() -> Column:
    return F.when(
        _is_true(F.col("line_item_line_item_type").isin(*RUNNING_USAGE_TYPES)), F.lit("Running_Usage")
    ).otherwise(F.lit("non_usage"))


def running_usage_amount() -> Column:
    """Usage amount of running-usage lines, 0 for other line types."""
    return F.when(
        _is_true(F.col("line_item_line_item_type").isin(*RUNNING_USAGE_TYPES)), F.col("line_item_usage_amount")
    ).otherwise(F.lit(0).cast("decimal(24,10)"))


def purchase_option() -> Column:
    return (
        F.when(_is_true(F.col("savings_plan_savings_plan_a_r_n") != ""), F.lit("SavingsPlan"))
        .when(_has_reservation(), F.lit("Reserved"))
        .when(_is_true(F.col("line_item_usage_type").contains("Spot")), F.lit("Spot"))
        .otherwise(F.lit("OnDemand"))
    )


def commitment_arn() -> Column:
    return (
        F.when(_is_true(F.col("savings_plan_savings_plan_a_r_n") != ""), F.col("savings_plan_savings_plan_a_r_n"))
        .when(_has_reservation(), F.col("reservation_reservation_a_r_n"))
        .otherwise(F.lit(""))
    )


def service_name() -> Column:
    marketplace = (F.col("bill_billing_entity") == "AWS Marketplace") & ~F.col("line_item_line_item_type").contains(
        "Discount"
    )
    return (
        F.when(_is_true(marketplace), F.col("product")["product_name"])
        .when(_is_true(F.col("product_servicecode") == ""), F.col("line_item_product_code"))
        .otherwise(F.col("product_servicecode"))
    )


def _ec2_spot_usage() -> Column:
    return _is_true(
        F.col("line_item_usage_type").contains("Spot")
        & (F.col("line_item_product_code") == "AmazonEC2")
        & (F.col("line_item_line_item_type") == "Usage")
    )


def instance_type_family() -> Column:
    desc = F.col("line_item_line_item_description")
    return F.when(_ec2_spot_usage(), F.split_part(desc, F.lit("."), F.lit(1))).otherwise(
        F.col("product")["instance_type_family"]
    )


def instance_type() -> Column:
    desc = F.col("line_item_line_item_description")
    return F.when(_ec2_spot_usage(), F.split_part(desc, F.lit(" "), F.lit(1))).otherwise(F.col("product_instance_type"))


def platform() -> Column:
    desc = F.col("line_item_line_item_description")
    spot = F.split_part(F.split_part(desc, F.lit(" "), F.lit(2)), F.lit("/"), F.lit(1))
    return F.when(_ec2_spot_usage(), spot).otherwise(F.col("product")["operating_system"])


def instance_vcpus(usage_type: str | Column = "line_item_usage_type") -> Column:
    """vCPUs from the size word of a usage type (first listed word it contains)."""
    u = _col(usage_type)
    expr = None
    for word, vcpus in VCPU_SIZES:
        cond = _is_true(u.contains(word))
        expr = F.when(cond, F.lit(vcpus)) if expr is None else expr.when(cond, F.lit(vcpus))
    return expr.otherwise(F.lit(0))


def not_container_task(operation: str | Column = "line_item_operation") -> Column:
    """Excludes container task operations; a NULL operation is kept."""
    return ~F.coalesce(_col(operation), F.lit("")).isin(*CONTAINER_TASK_OPERATIONS)
