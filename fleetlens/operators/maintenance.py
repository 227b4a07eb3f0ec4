"""Pending maintenance joined to instance collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import day_text

ACTION_COLUMNS = [
    "action",
    "description",
    "currentapplydate",
    "autoappliedafterdate",
    "forcedapplydate",
    "optinstatus",
]


def with_maintenance(rows: DataFrame, actions: DataFrame) -> DataFrame:
    """Left join instance rows to the actions collected for their ARN on the
    same calendar day, in the same account, region and payer.

    Actions on cluster ARNs, or collected on another day, never match; rows
    without a match keep one row with NULL action columns.
    """
    acts = actions.select(
        F.col("resourceidentifier").alias("dbinstancearn"),
        "accountid",
        "region",
        "payer_id",
        day_text("collection_date").alias("action_day"),
        *ACTION_COLUMNS,
    )
    keyed = rows.withColumn("action_day", day_text("collection_date"))
    return keyed.join(acts, ["dbinstancearn", "accountid", "region", "payer_id", "action_day"], "left").drop(
        "action_day"
    )


def pending_flag() -> F.Column:
    """1 when an action has any apply date set."""
    dated = F.coalesce("currentapplydate", "forcedapplydate", "autoappliedafterdate").isNotNull()
    return F.when(F.col("action").isNotNull() & dated, F.lit(1)).otherwise(F.lit(0))


def maintenance_view_columns() -> list:
    """Output columns of the maintenance view, in order."""
    return [
        "dbinstanceidentifier",
        "engine",
        "dbinstancestatus",
        "multiaz",
        "engineversion",
        "autominorversionupgrade",
        "accountid",
        "accountname",
        "collection_date",
        "region",
        "current_major_version",
        "latest_major_version",
        F.col("engineversion").alias("current_minor_version"),
        "latest_minor_version",
        "dbclusteridentifier",
        F.col("catalog_status").alias("engine_version_status"),
        "action",
        "description",
        "currentapplydate",
        "autoappliedafterdate",
        "forcedapplydate",
        "optinstatus",
        "payer_id",
        "year",
        "month",
        "day",
    ]
