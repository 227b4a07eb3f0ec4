"""Property test: cost categories of usage types and kinds of resource ids
agree with a direct Python reading of the rules on random inputs built from
the pieces the rules look for."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.functions import costs as C

PIECES = [
    "Aurora:StorageIOUsage", "Aurora:StorageUsage", "Aurora:IO-OptimizedStorageUsage", "Aurora:ServerlessV2Usage",
    "Aurora:ServerlessV2IOOptimizedUsage", "InstanceUsage:", "InstanceUsageIOOptimized:", "BoxUsage:", "SpotUsage:",
    "Multi-AZUsage:", "HighUsage:", "db.r6g.large", "USW2-", "EU-", "-", ":", "RDS:GP2-Storage", "x",
]
USAGE = st.lists(st.sampled_from(PIECES), min_size=1, max_size=3).map("".join)
ARN = st.tuples(
    st.sampled_from(["arn:aws:rds:us-east-1:1:", "arn:aws:rds::", "arn:aws:ec2:us-east-1:1:", ""]),
    st.sampled_from(["cluster:", "cluster-snapshot:", "db:", "snapshot:", ""]),
    st.sampled_from(["cluster-ABC", "orders-1", "rds:snap", "", "x:y"]),
).map("".join)

COMPUTE = ["InstanceUsage:", "AlwaysOnUsage:", "BoxUsage:", "DedicatedUsage:", "HighUsage:", "MirrorUsage:",
           "Multi-AZUsage:", "SpotUsage:", "InstanceUsageIOOptimized:"]


def expected_category(u: str) -> str:
    def whole_or_suffix(name):
        return u == name or u.endswith("-" + name)

    if whole_or_suffix("Aurora:StorageIOUsage"):
        return "io"
    if whole_or_suffix("Aurora:StorageUsage"):
        return "storage"
    if any(u.startswith(p) or ("-" + p) in u for p in COMPUTE) or u.endswith("Aurora:ServerlessV2Usage") or u.endswith(
        "Aurora:ServerlessV2IOOptimizedUsage"
    ):
        return "compute"
    if whole_or_suffix("Aurora:IO-OptimizedStorageUsage"):
        return "storage"
    return "other"


def _like(text: str, pattern: str) -> bool:
    regex = "".join(".*" if ch == "%" else re.escape(ch) for ch in pattern)
    return re.fullmatch(regex, text, re.S) is not None


def expected_kind_and_name(r: str) -> tuple[str, str]:
    if _like(r, "arn:aws:rds:%:cluster-snapshot:%"):
        kind = "snapshot"
    elif _like(r, "arn:aws:rds:%:cluster:%"):
        kind = "cluster"
    elif _like(r, "arn:aws:rds:%:db:%"):
        kind = "instance"
    else:
        kind = "unknown"
    marker = {"cluster": ":cluster:", "instance": ":db:"}.get(kind)
    name = r.split(marker, 1)[1] if marker else r
    return kind, name


@settings(max_examples=2, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(USAGE, min_size=150, max_size=150), st.lists(ARN, min_size=150, max_size=150))
def test_categories_and_resource_kinds_match_the_rules(spark, usages, arns):
    df = spark.createDataFrame([(u,) for u in usages], "u string")
    for row in df.select("u", C.cost_category("u").alias("c")).collect():
        assert row.c == expected_category(row.u), row.u
    df = spark.createDataFrame([(a,) for a in arns], "r string")
    for row in df.select("r", C.resource_type("r").alias("k"), C.extracted_name("r").alias("n")).collect():
        assert (row.k, row.n) == expected_kind_and_name(row.r), row.r
