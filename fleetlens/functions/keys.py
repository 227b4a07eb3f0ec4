"""Identity and label expressions used by report tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.dates import shift_days, to_date_value


def instance_key() -> Column:
    """``accountid|dbinstanceidentifier|region``: an instance is identified by
    all three, never by name alone.  NULL when any part is NULL."""
    return F.concat(F.col("accountid"), F.lit("|"), F.col("dbinstanceidentifier"), F.lit("|"), F.col("region"))


def is_cluster(cluster: str | Column = "dbclusteridentifier") -> Column:
    """'true' when the instance names a cluster (neither NULL nor empty)."""
    c = F.col(cluster) if isinstance(cluster, str) else cluster
    return F.when(F.coalesce(c != "", F.lit(False)), F.lit("true")).otherwise(F.lit("false"))


def engine_in_region(engine: str, region: str) -> Column:
    """The row's engine when it equals ``engine`` and its region equals
    ``region``; NULL otherwise."""
    match = (F.col("engine") == F.lit(engine)) & (F.col("region") == F.lit(region))
    return F.when(F.coalesce(match, F.lit(False)), F.col("engine"))


def window_label(as_of: date | str, days: int = 30) -> Column:
    """Label of a rolling window ending at ``as_of``, e.g.
    '01-Nov-2024 - 01-Dec-2024'."""
    end = to_date_value(as_of)
    start = shift_days(end, -days)
    return F.lit(f"{start.strftime('%d-%b-%Y')} - {end.strftime('%d-%b-%Y')}")
