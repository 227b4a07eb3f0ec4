"""Helpers shared by the report jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import DEFAULT_AS_OF
from fleetlens.functions.dates import default_day, to_date_value


def resolve(as_of: date | str | None, day: date | str | None = None) -> tuple[date, date]:
    """``as_of`` (default :data:`DEFAULT_AS_OF`) and the report day (default
    two days before it)."""
    as_of_d = to_date_value(as_of) if as_of is not None else DEFAULT_AS_OF
    day_d = to_date_value(day) if day is not None else default_day(as_of_d)
    return as_of_d, day_d


def instance_count() -> Column:
    """Distinct instances: (accountid, dbinstanceidentifier, region) triples,
    ignoring rows with a NULL part."""
    return F.count_distinct("accountid", "dbinstanceidentifier", "region")


def pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double; NULL for a zero denominator."""
    return F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))


def top_k(groups: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` aggregated groups in ``order`` with a 1-based ``rank``.

    The sort is a top-k (each task keeps k rows) followed by numbering of at
    most k rows, so it never gathers all groups in one task.
    """
    head = groups.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_total(head: DataFrame, total: DataFrame, name: str) -> DataFrame:
    """Attach the single value ``name`` of the one-row ``total`` to every row
    of ``head`` (a handful of report rows).

    The total row is appended and spread with a window over those few rows,
    so no join or cross product is needed.
    """
    marked = head.withColumn("_total_row", F.lit(False)).unionByName(
        total.select(name).withColumn("_total_row", F.lit(True)), allowMissingColumns=True
    )
    spread = F.max(F.when(F.col("_total_row"), F.col(name))).over(Window.partitionBy())
    return marked.withColumn(name, spread).filter(~F.col("_total_row")).drop("_total_row")


def coverage_band(avg: Column, upper_at_ninety: bool) -> Column:
    """'low' below 0.5, 'medium' below 0.9, 'high' below 1, 'full' at 1.

    Exactly 0.9 is 'medium' for engines and regions and 'high' for accounts.
    """
    medium = (avg < 0.9) if upper_at_ninety else (avg <= 0.9)
    return (
        F.when(avg < 0.5, F.lit("low"))
        .when(medium, F.lit("medium"))
        .when(avg < 1, F.lit("high"))
        .otherwise(F.lit("full"))
    )
