"""Property test: the backup freshness flag equals a direct Python reading
of the rule (collection day minus snapshot day at most one calendar day,
future snapshots count) over random times in mixed ISO forms.  The rows are
made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators import backups as B

BASE = datetime(2024, 11, 1)
MINUTES = st.integers(min_value=0, max_value=60 * 24 * 20)
FORMS = st.sampled_from(["%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%dT%H:%M:%S+00:00", "%Y-%m-%dT%H:%M:%S.123456+00:00", "%Y-%m-%d %H:%M:%S"])
SNAPSHOT = st.one_of(st.none(), st.just("garbage"), st.tuples(MINUTES, FORMS).map(lambda p: (BASE + timedelta(minutes=p[0])).strftime(p[1])))


def expected_fresh(collected: str, created: str | None) -> int:
    if created is None:
        return 0
    try:
        snap_day = date.fromisoformat(created[:10])
    except ValueError:
        return 0
    return 1 if (date.fromisoformat(collected[:10]) - snap_day).days <= 1 else 0


@settings(max_examples=2, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(MINUTES, SNAPSHOT), min_size=120, max_size=120))
def test_freshness_matches_calendar_day_rule(spark, cases):
    rows, snaps = [], []
    for i, (minutes, created) in enumerate(cases):
        collected = (BASE + timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append(("a1", "r1", f"db{i}", collected, None))
        if created is not None:
            snaps.append(("a1", f"db{i}", f"s{i}", f"arn:s{i}", created, None, "automated", None, "available", None, True,
                          collected, "r1"))
    instances = spark.createDataFrame(
        rows, "accountid string, region string, dbinstanceidentifier string, collection_date string, dbclusteridentifier string"
    )
    snapshots = spark.createDataFrame(
        snaps,
        "accountid string, dbinstanceidentifier string, dbsnapshotidentifier string, dbsnapshotarn string, "
        "snapshotcreatetime string, originalsnapshotcreatetime string, snapshottype string, snapshottarget string, "
        "status string, vpcid string, encrypted boolean, collection_date string, region string",
    )
    cluster_snapshots = spark.createDataFrame(
        [],
        "accountid string, dbclusteridentifier string, dbclustersnapshotidentifier string, dbclustersnapshotarn string, "
        "snapshotcreatetime string, status string, vpcid string, snapshottype string, storageencrypted boolean, "
        "collection_date string, region string",
    )
    got = {r.dbinstanceidentifier: r.fresh for r in B.with_backup(instances, snapshots, cluster_snapshots).collect()}
    for i, (minutes, created) in enumerate(cases):
        collected = (BASE + timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
        assert got[f"db{i}"] == expected_fresh(collected, created), (collected, created)
