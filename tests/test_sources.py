"""Round trips of the delivered-file readers and writers: source-case JSON,
text partition values with leading zeros, maintenance flattening and
account-day overwrite semantics.  All rows are made up for the tests."""

from __future__ import annotations

import json
import os
import uuid
from fleetlens.sources.schemas import MAINTENANCE_RESPONSE_SCHEMA
from fleetlens.sources.snapshot_files import infer_snapshots, read_snapshots


def _fresh(scratch_dir: str, name: str) -> str:
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex}")


def _write_lines(folder: str, objects: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.json"), "w") as out:
        for obj in objects:
            out.write(json.dumps(obj) + "\n")


def test_read_snapshots_source_case_and_zero_padded_partitions(spark, scratch_dir):
    root = _fresh(scratch_dir, "delivered")
    folder = os.path.join(root, "payer_id=004417290365", "year=2024", "month=09", "day=01")
    _write_lines(
        folder,
        [
            {
                "DBInstanceIdentifier": "db-1",
                "MultiAZ": True,
                "TagList": [{"Key": "env", "Value": "prod"}],
                "CertificateDetails": {"ValidTill": "2026-01-01T00:00:00Z"},
                "accountid": "000000000001",
                "UnknownKey": 5,
            },
            {"DBInstanceIdentifier": "db-2", "TagList": [], "accountid": "000000000001"},
            {"DBInstanceIdentifier": "db-2", "TagList": [], "accountid": "000000000001"},
        ],
    )
    df = read_snapshots(spark, root)
    assert len(df.columns) == 37 and df.columns[0] == "dbinstanceidentifier"
    rows = sorted(df.collect(), key=lambda r: r.dbinstanceidentifier)
    assert len(rows) == 3
    first = rows[0]
    assert first.multiaz is True and first.taglist[0].key == "env" and first.certificatedetails.validtill.startswith("2026")
    assert (first.payer_id, first.month, first.day) == ("004417290365", "09", "01")
    assert rows[1].taglist == [] and rows[1].multiaz is None


def test_infer_snapshots_unions_drifting_keys(spark, scratch_dir):
    root = _fresh(scratch_dir, "drift")
    _write_lines(os.path.join(root, "payer_id=01", "year=2024", "month=09", "day=01"), [{"DBInstanceIdentifier": "a", "Engine": "mysql"}])
    _write_lines(
        os.path.join(root, "payer_id=01", "year=2024", "month=10", "day=01"),
        [{"DBInstanceIdentifier": "b", "Engine": "postgres", "DeletionProtection": True}],
    )
    df = infer_snapshots(spark, root)
    assert {"dbinstanceidentifier", "engine", "deletionprotection", "payer_id", "month"} <= set(df.columns)
    got = {r.dbinstanceidentifier: (r.deletionprotection, r.payer_id, r.month) for r in df.collect()}
    assert got == {"a": (None, "01", "09"), "b": (True, "01", "10")}


def _response(account, payer, region, when, actions):
    return (account, payer, region, when, actions)


def _responses(spark, rows):
    return spark.createDataFrame(rows, MAINTENANCE_RESPONSE_SCHEMA)


def test_infer_snapshots_keeps_values_of_keys_that_differ_by_case(spark, scratch_dir):
    root = os.path.join(scratch_dir, "case-drift")
    for day, line in (("01", '{"Engine": "mysql"}'), ("02", '{"engine": "postgres"}')):
        folder = os.path.join(root, "payer_id=1", "year=2024", "month=09", f"day={day}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as f:
            f.write(line + "\n")
    df = infer_snapshots(spark, root)
    assert {r.engine for r in df.collect()} == {"mysql", "postgres"}
    assert df.columns.count("engine") == 1


def test_stored_schema_is_extended_by_new_files_only(spark, scratch_dir):
    root, store = _fresh(scratch_dir, "growing"), os.path.join(_fresh(scratch_dir, "schema"), "store")
    first = os.path.join(root, "payer_id=01", "year=2024", "month=09", "day=01")
    _write_lines(first, [{"DBInstanceIdentifier": "a", "AllocatedStorage": 5, "Endpoint": {"Port": 1}}])
    assert infer_snapshots(spark, root, schema_store=store).count() == 1
    # old files are not read for their types again
    for name in os.listdir(first):
        os.utime(os.path.join(first, name), (0, 0))
    assert infer_snapshots(spark, root, schema_store=store).first().allocatedstorage == 5
    second = os.path.join(root, "payer_id=01", "year=2024", "month=10", "day=01")
    _write_lines(second, [{"DBInstanceIdentifier": "b", "AllocatedStorage": 2.5, "Endpoint": {"Address": "x"}, "New": True}])
    got = {r.dbinstanceidentifier: r for r in infer_snapshots(spark, root, schema_store=store).collect()}
    assert (got["a"].allocatedstorage, got["b"].allocatedstorage) == (5.0, 2.5)
    assert (got["a"].endpoint.port, got["b"].endpoint.address, got["a"].new, got["b"].new) == (1, "x", None, True)
