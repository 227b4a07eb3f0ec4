"""Instance tags for the tag picker and tag filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tags_view(instances: DataFrame) -> DataFrame:
    """Distinct (instance, ARN, 'key:value') over all collected history.

    Text is kept exactly (case and blanks).  Empty or NULL keys are dropped;
    a NULL value gives a NULL tag text, kept once.  Repeats across runs
    collapse map-side before the shuffle.
    """
    return (
        instances.select("dbinstanceidentifier", "dbinstancearn", F.explode("taglist").alias("tag"))
        .filter(F.col("tag.key").isNotNull() & (F.col("tag.key") != ""))
        .select(
            "dbinstanceidentifier",
            "dbinstancearn",
            F.concat(F.col("tag.key"), F.lit(":"), F.col("tag.value")).alias("tag_info"),
        )
        .distinct()
    )


def with_tag(rows: DataFrame, tags: DataFrame, *wanted: str) -> DataFrame:
    """Keep rows whose ARN carried one of the tags on any collection day (semi-join)."""
    carriers = tags.filter(F.col("tag_info").isin(*wanted)).select("dbinstancearn")
    return rows.join(carriers, "dbinstancearn", "left_semi")
