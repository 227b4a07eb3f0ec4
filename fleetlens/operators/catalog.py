"""Version catalog operators: latest versions and support lifecycles.

The catalogs (engine versions and major-version lifecycles) are published
lists of a fixed, small size - a few hundred rows whatever the fleet size - so
their derived tables are broadcast to the joins that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.versions import major_rank_keys, minor_rank_keys, minor_sort_text, version_number

STANDARD_SUPPORT = "open-source-rds-standard-support"
EXTENDED_SUPPORT = "open-source-rds-extended-support"


def _not_limitless() -> F.Column:
    return ~F.coalesce(F.col("supportslimitlessdatabase"), F.lit(False))


def _top_three(ranked: DataFrame, keys: list[str], value: str, prefix: str) -> DataFrame:
    """Turn dense ranks 1-3 into N, N-1 and N-2 columns; a shared rank keeps
    the greatest text, a missing rank is NULL."""
    return ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("rank") == 1, F.col(value))).alias(prefix),
        F.max(F.when(F.col("rank") == 2, F.col(value))).alias(f"{prefix}_n1"),
        F.max(F.when(F.col("rank") == 3, F.col(value))).alias(f"{prefix}_n2"),
    )


def available_majors(engine_versions: DataFrame) -> DataFrame:
    """Distinct engine and major version of available, non-limitless versions."""
    return (
        engine_versions.filter((F.col("status") == "available") & _not_limitless())
        .select("engine", "majorengineversion")
        .distinct()
    )


def latest_major_versions(engine_versions: DataFrame) -> DataFrame:
    """Newest, second and third newest available major version per engine.

    Candidates are available, non-limitless majors.  Ranking is dense, by the
    integer before the first dot then the one after it, both descending; a
    major whose first part is not an integer ranks after the others.
    """
    k1, k2 = major_rank_keys("majorengineversion")
    order = Window.partitionBy("engine").orderBy(k1.desc_nulls_last(), k2.desc())
    ranked = available_majors(engine_versions).withColumn("rank", F.dense_rank().over(order))
    return _top_three(ranked, ["engine"], "majorengineversion", "latest_major_version")


def latest_minor_versions(engine_versions: DataFrame) -> DataFrame:
    """Newest, second and third newest version per engine and major, any status.

    Ranking is dense by the three leading integers (when the text starts
    digits.digits.digits, else 0) and then the whole text, all descending.
    """
    candidates = (
        engine_versions.filter(_not_limitless())
        .select("engine", "majorengineversion", "engineversion")
        .distinct()
    )
    k1, k2, k3 = minor_rank_keys("engineversion")
    order = Window.partitionBy("engine", "majorengineversion").orderBy(
        k1.desc(), k2.desc(), k3.desc(), F.col("engineversion").desc_nulls_last()
    )
    ranked = candidates.withColumn("rank", F.dense_rank().over(order))
    return _top_three(ranked, ["engine", "majorengineversion"], "engineversion", "latest_minor_version")


def support_lifecycle_dates(major_versions: DataFrame) -> DataFrame:
    """Standard and extended support start and end per engine and major, as
    'yyyy-MM-dd' text (UTC).  Majors without lifecycle entries give no row."""
    entries = major_versions.select(
        "engine", "majorengineversion", F.explode("supportedenginelifecycles").alias("life")
    )

    def pick(name: str, field: str) -> F.Column:
        when = F.col("life.lifecyclesupportname") == name
        return F.max(F.when(when, F.date_format(F.col(f"life.{field}"), "yyyy-MM-dd")))

    return entries.groupBy("engine", "majorengineversion").agg(
        pick(STANDARD_SUPPORT, "lifecyclesupportstartdate").alias("standard_support_start"),
        pick(STANDARD_SUPPORT, "lifecyclesupportenddate").alias("standard_support_end"),
        pick(EXTENDED_SUPPORT, "lifecyclesupportstartdate").alias("extended_support_start"),
        pick(EXTENDED_SUPPORT, "lifecyclesupportenddate").alias("extended_support_end"),
    )


def catalog_entries(engine_versions: DataFrame) -> DataFrame:
    """Distinct catalog rows keyed by (engine, engineversion).

    A version listed with two statuses or majors stays twice, so a join on it
    copies the instance row once per entry.
    """
    return (
        engine_versions.select(
            "engine",
            "engineversion",
            F.col("majorengineversion").alias("current_major_version"),
            F.col("status").alias("catalog_status"),
        )
        .distinct()
    )


def engine_version_keys(engine_versions: DataFrame) -> DataFrame:
    """Comparable keys of each catalog version."""
    return (
        engine_versions.select("engine", "engineversion")
        .distinct()
        .select(
            "engine",
            "engineversion",
            minor_sort_text("engineversion").alias("minor_sort_text"),
            version_number("engineversion").alias("version_number"),
        )
    )


def version_lookups(engine_versions: DataFrame, major_versions: DataFrame | None = None) -> dict[str, DataFrame]:
    """The catalog-derived lookup tables, each marked for broadcast."""
    out = {
        "catalog": F.broadcast(catalog_entries(engine_versions)),
        "majors": F.broadcast(latest_major_versions(engine_versions)),
        "minors": F.broadcast(
            latest_minor_versions(engine_versions).withColumnRenamed("majorengineversion", "current_major_version")
        ),
    }
    if major_versions is not None:
        out["lifecycles"] = F.broadcast(
            support_lifecycle_dates(major_versions).withColumnRenamed("majorengineversion", "current_major_version")
        )
    return out
