"""The scheduled refresh publishes datasets equal to the standalone views."""

from __future__ import annotations

import os
import uuid

from compare import data_root
from fleetlens.plans import backup_reports, inventory_reports
from fleetlens.plans.refresh import fleet_refresh


def test_published_datasets_equal_the_views(spark, scratch_dir):
    root = os.path.join(data_root(), "odd")
    out = os.path.join(scratch_dir, f"refresh-{uuid.uuid4().hex}")
    counts = {r.dataset: r.rows for r in fleet_refresh(spark, root, out_root=out).collect()}
    for name, job in (
        ("inventory", inventory_reports.inventory_view),
        ("backups", backup_reports.backup_view),
        ("maintenance", inventory_reports.maintenance_view),
        ("tags", inventory_reports.tags_view),
    ):
        view = job(spark, root)
        published = spark.read.schema(view.schema).parquet(os.path.join(out, name)).select(*view.columns)
        assert counts[name] == view.count()
        assert sorted(map(repr, published.collect())) == sorted(map(repr, view.collect()))
    assert spark.catalog.tableExists("rds_inventory_view")
