"""Collection jobs: flatten saved maintenance responses into stored,
day-partitioned maintenance actions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import scratch_root
from fleetlens.sources.maintenance_files import collect_maintenance
from fleetlens.sources.tables import FleetTables


def maintenance_collection(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Flatten the saved responses under ``root`` and store them as JSON lines
    partitioned by payer, year, month, day and account at ``out_path``
    (default: a new folder under the session's checkpoint folder).  Returns
    the stored rows."""
    target = out_path or f"{scratch_root(spark)}/maintenance-actions-{uuid.uuid4().hex}"
    return collect_maintenance(FleetTables.of(spark, root).maintenance_responses, target)
