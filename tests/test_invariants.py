"""Invariants of the views whose full output is not fixed: totals reconcile
with the billing lines, cost categories add up, resource lists only cover the
last 30 days, and the summary keeps one row per group."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from compare import data_root
from fleetlens.operators import costs as O
from fleetlens.plans import backup_reports, cost_reports
from fleetlens.sources.tables import FleetTables

AS_OF = date(2024, 12, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    root = os.path.join(data_root(), request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    return FleetTables(spark, root)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_billing_summary_reconciles_with_lines(spark, tables):
    lines = O.recent_periods(tables.billing_items, AS_OF)
    summary = cost_reports.billing_summary_view(spark, tables.root)
    assert _total(summary, "unblended_cost") == _total(lines, "line_item_unblended_cost")
    assert _total(summary, "amortized_cost") == _total(lines.select(O.C.amortized_cost().alias("a")), "a")
    assert summary.count() == summary.select(*[c for c in summary.columns if c not in (
        "resource_id_count", "usage_quantity", "unblended_cost", "amortized_cost", "ri_sp_trueup",
        "ri_sp_upfront_fees", "public_cost")]).distinct().count()


def test_adaptive_grain_is_day_recently_and_month_before(spark, tables):
    summary = cost_reports.billing_summary_view(spark, tables.root)
    old = summary.filter(F.col("usage_date") < F.lit("2024-09-01").cast("timestamp"))
    assert old.filter(F.dayofmonth("usage_date") != 1).count() == 0


def test_cost_summary_reconciles_and_lists_only_recent_resources(spark, tables):
    costs = cost_reports.cost_summary_view(spark, tables.root)
    lines = O.cost_lines(tables.billing_items, tables.account_map, AS_OF)
    assert _total(costs, "unblended_cost") == _total(lines, "line_item_unblended_cost")
    listed = costs.filter(F.col("resource_id").isNotNull())
    assert listed.filter(F.col("usage_date") < F.lit("2024-11-01").cast("timestamp")).count() == 0
    assert len(costs.columns) == 34


def test_spend_reports_agree_with_each_other(spark, tables):
    by_engine = _total(cost_reports.monthly_spend(spark, tables.root, by="engine"), "cost")
    by_region = _total(cost_reports.monthly_spend(spark, tables.root, by="region"), "cost")
    share = _total(cost_reports.engine_spend_share(spark, tables.root), "cost")
    rollup = cost_reports.spend_rollup(spark, tables.root)
    total = rollup.filter(F.col("level") == "total").first().cost
    assert by_engine == by_region == share == total


def test_a_window_without_rows_still_has_its_total(spark, tables):
    (spend,) = cost_reports.spend_rollup(spark, tables.root, date(1999, 1, 1)).collect()
    assert spend["level"] == "total" and spend["cost"] is None and spend["payer"] is None
    (backups,) = backup_reports.backup_calendar(spark, tables.root, date(1999, 1, 1)).collect()
    assert set(backups) == {None} and len(backups) == 18


def test_calendar_means_equal_those_of_the_rows(spark, tables):
    rows = backup_reports.backup_rows(tables, AS_OF, AS_OF)
    total = backup_reports.backup_calendar(spark, tables.root, AS_OF).where(
        "accountid IS NULL AND accountname IS NULL AND dbinstanceidentifier IS NULL AND region IS NULL"
    )
    assert rows.agg(F.avg("fresh")).first()[0] in [r["day_14"] for r in total.collect()]
