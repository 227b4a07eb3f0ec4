"""Engine-version keys and compliance verdicts as column expressions.

Version text comes in several shapes: plain ``8.0.35``, Aurora
``8.0.mysql_aurora.3.04.1``, Oracle release updates
``19.0.0.0.ru-2024-10.rur-2024-10.r1`` and suffixed ``5.7.44-rds.20240408``.
Every function here is a built-in Spark expression, so it runs inside generated
code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_field(version: str | Column, n: int, sep: str = ".") -> Column:
    """The n-th ``sep``-separated field (from 1) as a long; NULL if not an integer."""
    return F.split_part(_col(version), F.lit(sep), F.lit(n)).try_cast("long")


def int_field_or_zero(version: str | Column, n: int, sep: str = ".") -> Column:
    return F.coalesce(int_field(version, n, sep), F.lit(0).cast("long"))


def major_rank_keys(major: str | Column) -> tuple[Column, Column]:
    """Sort keys of a major version: the integer before the first dot (NULL when
    it is not an integer, which ranks last) and the one after it (0 if absent)."""
    return int_field(major, 1), int_field_or_zero(major, 2)


_LEADING_PARTS = r"^(\d+)(?:\.(\d+))?(?:\.(\d+))?"


def minor_rank_keys(version: str | Column) -> tuple[Column, Column, Column]:
    """Up to three leading integers of a version, 0 for those it lacks: 13.15 ranks above 13.9."""
    v = _col(version)
    return tuple(
        F.coalesce(F.regexp_extract(v, _LEADING_PARTS, i).try_cast("long"), F.lit(0).cast("long"))
        for i in (1, 2, 3)
    )


def minor_sort_text(version: str | Column) -> Column:
    """Text key used to compare minor versions.

    Release-update and Aurora versions (containing ``ru-``, ``aurora`` or
    ``rur``) are kept as they are; others become the decimal text of
    ``p1*1,000,000 + p2*1,000 + p3`` with non-integer parts as 0.  The key is
    compared as text, so ``...aurora.3.9.0`` sorts above ``...aurora.3.10.0``.
    """
    v = _col(version)
    numeric = (
        int_field_or_zero(v, 1) * F.lit(1_000_000)
        + int_field_or_zero(v, 2) * F.lit(1_000)
        + int_field_or_zero(v, 3)
    )
    keep = v.contains("ru-") | v.contains("aurora") | v.contains("rur")
    return F.when(v.isNull(), F.lit(None).cast("string")).when(keep, v).otherwise(numeric.cast("string"))


def version_number(version: str | Column) -> Column:
    """Numeric version key.

    Aurora: ``p1*10^10 + p2*10^9 + a1*10^6 + a2*10^3 + a3`` (a = fields after
    ``aurora.``); release updates: ``p1*10^9 + year*10^5 + month*100 +`` last
    digit; otherwise ``p1*10^4 + p2*100 + p3``.  Non-integer parts count 0.
    """
    v = _col(version)
    p1, p2, p3 = (int_field_or_zero(v, i) for i in (1, 2, 3))
    after_aurora = F.split_part(v, F.lit("aurora."), F.lit(2))
    a1, a2, a3 = (int_field_or_zero(after_aurora, i) for i in (1, 2, 3))
    ru_year = F.coalesce(F.regexp_extract(v, r"ru-(\d+)-(\d+)", 1).try_cast("long"), F.lit(0).cast("long"))
    ru_month = F.coalesce(F.regexp_extract(v, r"ru-(\d+)-(\d+)", 2).try_cast("long"), F.lit(0).cast("long"))
    last_digit = F.coalesce(F.regexp_extract(v, r"(\d)$", 1).try_cast("long"), F.lit(0).cast("long"))
    aurora = p1 * F.lit(10**10) + p2 * F.lit(10**9) + a1 * F.lit(10**6) + a2 * F.lit(10**3) + a3
    release = p1 * F.lit(10**9) + ru_year * F.lit(10**5) + ru_month * F.lit(100) + last_digit
    plain = p1 * F.lit(10**4) + p2 * F.lit(100) + p3
    return (
        F.when(v.isNull(), F.lit(None).cast("long"))
        .when(v.contains("aurora"), aurora)
        .when(v.contains("ru-"), release)
        .otherwise(plain)
    )


def _true_false(cond: Column) -> Column:
    return F.when(cond, F.lit("True")).otherwise(F.lit("False"))


def major_status(current: str | Column, target: str | Column) -> Column:
    """'True' when the current major version meets the target.

    Missing (NULL or empty) current or target passes.  A dotted current
    version compares ``p1*100 + p2`` of both sides, otherwise both sides are
    compared as integers; any non-integer part fails.
    """
    cur, tgt = _col(current), _col(target)
    missing = tgt.isNull() | (tgt == "") | cur.isNull() | (cur == "")
    dotted = int_field(cur, 1) * 100 + int_field(cur, 2) >= int_field(tgt, 1) * 100 + int_field(tgt, 2)
    whole = cur.try_cast("long") >= tgt.try_cast("long")
    ok = F.when(cur.contains("."), F.coalesce(dotted, F.lit(False))).otherwise(F.coalesce(whole, F.lit(False)))
    return F.when(missing, F.lit("True")).otherwise(_true_false(ok))


def strip_suffix(version: str | Column) -> Column:
    """The version without a '-suffix' on its numeric parts
    (``5.7.44-rds.20240408`` -> ``5.7.44``)."""
    return F.regexp_replace(_col(version), r"-[^.]*(\..*)?$", "")


def minor_status(current_version: str | Column, target: str | Column, rule: str = "text") -> Column:
    """'True' when the running version meets the target minor version.

    ``rule="text"`` (the default) compares the sort texts of both
    versions as text, a missing key counting as '0', so
    ``...aurora.3.9.0`` beats ``...aurora.3.10.0``.  ``rule="numeric"``
    compares numeric version keys of the versions without their dash suffix;
    a missing target passes.
    """
    if rule == "numeric":
        cur = version_number(strip_suffix(current_version))
        tgt = version_number(strip_suffix(target))
        return _true_false(F.coalesce(cur >= tgt, tgt.isNull()))
    if rule != "text":
        raise ValueError("rule must be 'text' or 'numeric'")
    cur = F.coalesce(minor_sort_text(current_version), F.lit("0"))
    tgt = F.coalesce(minor_sort_text(target), F.lit("0"))
    return _true_false(cur >= tgt)


def latest_flag(current: str | Column, latest: str | Column) -> Column:
    """'True' when current equals latest; NULL on either side gives 'False'."""
    return _true_false(F.coalesce(_col(current) == _col(latest), F.lit(False)))


def pick_target(kind: str, lag: int) -> Column:
    """Target column N, N-1 or N-2 of ``latest_{kind}_version``."""
    if lag not in (0, 1, 2):
        raise ValueError("lag must be 0, 1 or 2")
    suffix = "" if lag == 0 else f"_n{lag}"
    return F.col(f"latest_{kind}_version{suffix}")
