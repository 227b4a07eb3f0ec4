"""Hand-built cases for the column functions: each boundary of the version,
support, posture, freshness and cost rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from fleetlens.functions import costs as C
from fleetlens.functions import posture as P
from fleetlens.functions import versions as V


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_version_number_examples(spark):
    got = _one(
        spark,
        V.version_number("v"),
        [("8.0.mysql_aurora.3.04.1",), ("19.0.0.0.ru-2025-01.rur-2025-01.r1",), ("8.0.35",), ("5.7.44-rds.20240408",), (None,)],
        "v string",
    )
    assert got == [80003004001, 19202500101, 80035, 50700, None]


def test_minor_sort_text_keeps_release_and_aurora_versions(spark):
    got = _one(
        spark,
        V.minor_sort_text("v"),
        [("8.0.35",), ("8.0.mysql_aurora.3.9.0",), ("19.0.0.0.ru-2024-10.rur-2024-10.r1",), ("5.7.44-rds.20240408",), ("16",)],
        "v string",
    )
    assert got == ["8000035", "8.0.mysql_aurora.3.9.0", "19.0.0.0.ru-2024-10.rur-2024-10.r1", "5007000", "16000000"]


def test_minor_status_compares_text(spark):
    rows = [
        ("8.0.mysql_aurora.3.9.0", "8.0.mysql_aurora.3.10.0"),
        ("8.0.35", "8.0.36"),
        ("8.0.36", "8.0.36"),
        ("8.0.9", None),
    ]
    got = _one(spark, V.minor_status("cur", "tgt"), rows, "cur string, tgt string")
    assert got == ["True", "False", "True", "True"]


def test_major_status_cases(spark):
    rows = [("5.7", "8.0"), ("16", "15"), ("15", "16"), (None, "16"), ("16", ""), ("10.11", "11.4"), ("8.0", "8"), ("x", "16")]
    got = _one(spark, V.major_status("cur", "tgt"), rows, "cur string, tgt string")
    assert got == ["False", "True", "False", "True", "True", "False", "False", "False"]


def test_support_status_boundaries(spark):
    as_of = date(2024, 2, 14)
    rows = [
        ("2024-02-14", "2024-02-15"),  # standard ends today, extended tomorrow
        ("2024-02-14", "2024-02-14"),  # both end today
        (None, None),  # no dates
        ("2024-02-15", None),  # standard ends tomorrow
        ("2020-01-01", None),  # no extended support date
    ]
    got = _one(spark, P.support_status("std", "ext", as_of), rows, "std string, ext string")
    assert got == ["Extended Support", "End of Extended Support", "Standard Support", "Standard Support", "End of Extended Support"]


def test_certificate_status(spark):
    as_of = date(2024, 2, 14)
    rows = [("2024-02-15T00:00:00Z",), ("2024-02-14T23:59:59Z",), (None,), ("garbage",), ("2026-07-22 20:36:32+00:00",)]
    got = _one(spark, P.certificate_status("v", as_of), rows, "v string")
    assert got == ["Active", "Expired", "Expired", "Expired", "Active"]


def test_posture_labels_on_null(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    got = df.select(
        P.multiaz_status("b"), P.public_status("b"), P.public_flag("b"), P.encryption_status("b"), P.auto_minor_status("b")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("True", "True", 1, "Encrypted", "True"),
        ("False", "False", 0, "Unencrypted", "False"),
        ("True", "False", 1, "Unencrypted", "False"),
    ]


def test_processor_and_backup_labels(spark):
    got = _one(spark, P.processor_type("c"), [("db.serverless",), ("db.r6g.large",), ("db.m5.large",), (None,)], "c string")
    assert got == ["Serverless", "Graviton", "x86 (Intel/AMD)", "x86 (Intel/AMD)"]
    got = _one(spark, P.backup_status("r"), [(0,), (1,), (None,)], "r int")
    assert got == ["BackupNotEnabled", "BackupEnabled", "BackupNotEnabled"]


def test_cost_categories(spark):
    rows = [
        ("Aurora:StorageIOUsage",),
        ("USW2-Aurora:StorageIOUsage",),
        ("USW2-Aurora:StorageUsage",),
        ("EU-InstanceUsage:db.r6g.large",),
        ("InstanceUsageIOOptimized:db.r6g.large",),
        ("USE2-Aurora:ServerlessV2Usage",),
        ("USW2-Aurora:IO-OptimizedStorageUsage",),
        ("USW2-RDS:GP2-Storage",),
        (None,),
    ]
    got = _one(spark, C.cost_category("u"), rows, "u string")
    assert got == ["io", "io", "storage", "compute", "compute", "compute", "storage", "other", "other"]


def test_resource_kind_and_name(spark):
    rows = [
        ("arn:aws:rds:us-east-1:111122223333:cluster:cluster-abc",),
        ("arn:aws:rds:us-east-1:111122223333:cluster-snapshot:rds:snap-1",),
        ("arn:aws:rds:us-east-1:111122223333:db:orders-1",),
        ("i-0123456789",),
        ("",),
    ]
    df = spark.createDataFrame(rows, "r string")
    got = [tuple(x) for x in df.select(C.resource_type("r"), C.extracted_name("r")).collect()]
    assert got == [
        ("cluster", "cluster-abc"),
        ("snapshot", "arn:aws:rds:us-east-1:111122223333:cluster-snapshot:rds:snap-1"),
        ("instance", "orders-1"),
        ("unknown", "i-0123456789"),
        ("unknown", ""),
    ]


def test_vcpus_first_match_wins(spark):
    rows = [("InstanceUsage:db.r5.12xlarge",), ("InstanceUsage:db.t3.micro",), ("InstanceUsage:db.m5.xlarge",), ("Storage",)]
    assert _one(spark, C.instance_vcpus("u"), rows, "u string") == [2, 1, 2, 0]


def test_amortized_cost_rules(spark):
    schema = (
        "line_item_line_item_type string, line_item_product_code string, reservation_reservation_a_r_n string, "
        "line_item_unblended_cost decimal(24,10), savings_plan_savings_plan_effective_cost decimal(24,10), "
        "savings_plan_total_commitment_to_date decimal(24,10), savings_plan_used_commitment decimal(24,10), "
        "reservation_effective_cost decimal(24,10), reservation_unused_amortized_upfront_fee_for_billing_period decimal(24,10), "
        "reservation_unused_recurring_fee decimal(24,10)"
    )
    from decimal import Decimal as D

    rows = [
        ("SavingsPlanRecurringFee", "AmazonRDS", "", D(9), None, D(10), D(7), None, None, None),
        ("RIFee", "AmazonRDS", "arn:ri", D(9), None, None, None, None, D(2), D(3)),
        ("SavingsPlanNegation", "AmazonRDS", "", D(-4), None, None, None, None, None, None),
        ("Fee", "AmazonRDS", "arn:ri", D(100), None, None, None, None, None, None),
        ("Fee", "AmazonRDS", None, D(100), None, None, None, None, None, None),
        ("Refund", "ComputeSavingsPlans", "", D(-5), None, None, None, None, None, None),
        ("Usage", "AmazonRDS", "", D(1), None, None, None, None, None, None),
        ("SavingsPlanCoveredUsage", "AmazonRDS", "", D(8), None, None, None, None, None, None),
    ]
    got = _one(spark, C.amortized_cost(), rows, schema)
    assert [None if g is None else float(g) for g in got] == [3.0, 5.0, 0.0, 0.0, 100.0, 0.0, 1.0, None]


def test_not_container_task_keeps_null(spark):
    rows = [("EKSPod-EC2",), ("ECSTask-EC2",), (None,), ("CreateDBInstance",)]
    assert _one(spark, C.not_container_task("o"), rows, "o string") == [False, False, True, True]


def test_purchase_option_order(spark):
    schema = "savings_plan_savings_plan_a_r_n string, reservation_reservation_a_r_n string, line_item_usage_type string"
    rows = [("arn:sp", "arn:ri", "x"), ("", "arn:ri", "x"), (None, None, "SpotUsage"), ("", "", "BoxUsage")]
    assert _one(spark, C.purchase_option(), rows, schema) == ["SavingsPlan", "Reserved", "Spot", "OnDemand"]


def test_support_status_standalone_labels(spark):
    as_of = date(2024, 2, 14)
    rows = [(None, None), ("2024-03-01", None), ("2024-02-01", "2025-01-01"), ("2024-02-01", None)]
    got = _one(spark, P.support_status("std", "ext", as_of, labels="standalone"), rows, "std string, ext string")
    assert got == ["No EOS Data", "Standard Support", "Extended Support", "End of Life"]


def test_numeric_minor_rule(spark):
    rows = [
        ("8.0.mysql_aurora.3.9.0", "8.0.mysql_aurora.3.10.0"),
        ("5.7.44-rds.20240408", "5.7.44"),
        ("8.0.35", "8.0.36"),
        ("8.0.36", None),
    ]
    got = _one(spark, V.minor_status("cur", "tgt", rule="numeric"), rows, "cur string, tgt string")
    assert got == ["False", "True", "False", "True"]
    got = _one(spark, V.strip_suffix("cur"), rows, "cur string, tgt string")
    assert got == ["8.0.mysql_aurora.3.9.0", "5.7.44", "8.0.35", "8.0.36"]
