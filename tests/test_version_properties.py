"""Property test: the version-key column functions agree with a direct
Python reading of the rules on random version strings (plain, Aurora,
release-update and suffixed shapes, plus junk)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.functions import versions as V

NUM = st.integers(min_value=0, max_value=40).map(str) | st.sampled_from(["00", "04", "10", "123"])
PLAIN = st.lists(NUM, min_size=1, max_size=4).map(".".join)
AURORA = st.tuples(NUM, NUM, NUM, NUM, NUM).map(lambda p: f"{p[0]}.{p[1]}.mysql_aurora.{p[2]}.{p[3]}.{p[4]}")
RELEASE = st.tuples(NUM, st.integers(2019, 2026), st.integers(1, 12), st.integers(1, 9)).map(
    lambda p: f"{p[0]}.0.0.0.ru-{p[1]}-{p[2]:02d}.rur-{p[1]}-{p[2]:02d}.r{p[3]}"
)
SUFFIXED = st.tuples(PLAIN, st.sampled_from(["-rds.20240408", "-limitless", "-x"])).map("".join)
JUNK = st.text(alphabet="0123456789.-abrux", max_size=12)
VERSION = PLAIN | AURORA | RELEASE | SUFFIXED | JUNK


def _int_or_zero(text: str) -> int:
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else 0


def _field(text: str, n: int, sep: str = ".") -> str:
    parts = text.split(sep)
    return parts[n - 1] if n <= len(parts) else ""


def expected_sort_text(v: str) -> str:
    if "ru-" in v or "aurora" in v or "rur" in v:
        return v
    p = [_int_or_zero(_field(v, i)) for i in (1, 2, 3)]
    return str(p[0] * 1_000_000 + p[1] * 1_000 + p[2])


def expected_number(v: str) -> int:
    p = [_int_or_zero(_field(v, i)) for i in (1, 2, 3)]
    if "aurora" in v:
        tail = v.split("aurora.", 1)[1] if "aurora." in v else ""
        a = [_int_or_zero(_field(tail, i)) for i in (1, 2, 3)]
        return p[0] * 10**10 + p[1] * 10**9 + a[0] * 10**6 + a[1] * 10**3 + a[2]
    if "ru-" in v:
        m = re.search(r"ru-(\d+)-(\d+)", v)
        year, month = (int(m.group(1)), int(m.group(2))) if m else (0, 0)
        last = int(v[-1]) if v and v[-1].isdigit() else 0
        return p[0] * 10**9 + year * 10**5 + month * 100 + last
    return p[0] * 10**4 + p[1] * 100 + p[2]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(VERSION, min_size=200, max_size=200))
def test_version_keys_match_the_rules(spark, versions):
    df = spark.createDataFrame([(v,) for v in versions], "v string")
    got = df.select("v", V.minor_sort_text("v").alias("t"), V.version_number("v").alias("n")).collect()
    for row in got:
        assert row.t == expected_sort_text(row.v), row.v
        assert row.n == expected_number(row.v), row.v


MAJOR = st.sampled_from(["", "5.7", "8.0", "8.4", "10", "10.11", "11.4", "15", "16", "17", "16.", "x", "15.00", "16.00"]) | NUM


def _int_or_none(text: str) -> int | None:
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None


def expected_major_status(cur: str | None, tgt: str | None) -> str:
    if not tgt or not cur:
        return "True"
    if "." in cur:
        parts = [_int_or_none(_field(v, i)) for v in (cur, tgt) for i in (1, 2)]
        if None in parts:
            return "False"
        return "True" if parts[0] * 100 + parts[1] >= parts[2] * 100 + parts[3] else "False"
    c, t = _int_or_none(cur), _int_or_none(tgt)
    if c is None or t is None:
        return "False"
    return "True" if c >= t else "False"


def expected_minor_status(cur: str | None, tgt: str | None) -> str:
    key_cur = expected_sort_text(cur) if cur is not None else "0"
    key_tgt = expected_sort_text(tgt) if tgt is not None else "0"
    return "True" if key_cur.encode() >= key_tgt.encode() else "False"


@settings(max_examples=2, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(MAJOR | st.none(), MAJOR | st.none()), min_size=150, max_size=150),
    st.lists(st.tuples(VERSION | st.none(), VERSION | st.none()), min_size=150, max_size=150),
)
def test_compliance_verdicts_match_the_rules(spark, majors, minors):
    df = spark.createDataFrame(majors, "cur string, tgt string")
    for row in df.select("cur", "tgt", V.major_status("cur", "tgt").alias("s")).collect():
        assert row.s == expected_major_status(row.cur, row.tgt), (row.cur, row.tgt)
    df = spark.createDataFrame(minors, "cur string, tgt string")
    for row in df.select("cur", "tgt", V.minor_status("cur", "tgt").alias("s")).collect():
        assert row.s == expected_minor_status(row.cur, row.tgt), (row.cur, row.tgt)
