"""How the fleet changed over its collected history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.plans.inventory_reports import scoped_instances
from fleetlens.sources.tables import FleetTables

INSTANCE = ["accountid", "region", "dbinstanceidentifier"]


def periods(rows: DataFrame, key: list[str], time: str, state: list[str]) -> DataFrame:
    """Consecutive rows of a ``key`` with an equal ``state`` as one period:
    ``(*key, *state, valid_from, valid_to, runs)``.

    Repeated rows count once and rows with a null in ``state`` are ignored.  A
    state that returns after another one begins a new period; time without rows
    does not end one.
    """
    runs = rows.select(*key, time, *state).dropna(subset=state).distinct()
    ordered = Window.partitionBy(*key).orderBy(time, *state)
    now = F.struct(*state)
    begins = (~F.lag(now).over(ordered).eqNullSafe(now)).cast("int")
    numbered = runs.withColumn("_begins", begins).withColumn("_period", F.sum("_begins").over(ordered))
    return (
        numbered.groupBy(*key, "_period", *state)
        .agg(F.min(time).alias("valid_from"), F.max(time).alias("valid_to"), F.count("*").alias("runs"))
        .drop("_period")
    )


def instance_config_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which an instance kept its engine version and class, which show upgrades and resizes."""
    return periods(
        scoped_instances(FleetTables.of(spark, root)), INSTANCE, "collection_date", ["engineversion", "dbinstanceclass"]
    )
