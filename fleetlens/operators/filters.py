"""Report filters: account, account-name, region, engine and payer scopes,
include/exclude lists, usage-type text filters, tag filters and drill-down.

A scope is bound per dataset through a column map, because the same filter
reads different columns in different views (the engine is ``engine`` on
inventory rows but ``database_engine`` on cost lines).  Every filter keeps
only non-NULL matches, and an empty or missing list applies no filter.
Filters are plain predicates, so Catalyst pushes those on scanned columns
into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scope:
    """The filter controls of the reports.  ``None`` or empty means "All"."""

    accounts: Sequence[str] | None = None
    account_names: Sequence[str] | None = None
    regions: Sequence[str] | None = None
    engines: Sequence[str] | None = None
    payers: Sequence[str] | None = None
    #: A ``key:value`` tag the instance carried on any collection day.
    tag: str | None = None
    instances: Sequence[str] | None = None
    #: Several such tags; an instance passes with any of them.
    tags: Sequence[str] | None = None

    def values(self) -> dict[str, Sequence[str]]:
        fields = ("accounts", "account_names", "regions", "engines", "payers", "instances")
        return {f: getattr(self, f) for f in fields if getattr(self, f)}

    def carried_tags(self) -> list[str]:
        """All tags of which an instance must have carried one."""
        return [*(self.tags or []), *([self.tag] if self.tag else [])]

    def without_names(self) -> Scope:
        """The scope for rows that carry no account name."""
        return replace(self, account_names=None)


#: Scope field -> column, per row set.
INVENTORY_COLUMNS = {
    "accounts": "accountid",
    "account_names": "accountname",
    "regions": "region",
    "engines": "engine",
    "payers": "payer_id",
    "instances": "dbinstanceidentifier",
}
#: Raw billing lines (all products); product attributes come from the map.
BILLING_COLUMNS = {
    "accounts": "line_item_usage_account_id",
    "account_names": "line_item_usage_account_name",
    "regions": "product.region",
    "engines": "product.database_engine",
    "payers": "bill_payer_account_id",
}
COST_COLUMNS = {
    "accounts": "account_id",
    "account_names": "account_name",
    "regions": "region",
    "engines": "database_engine",
    "payers": "payer",
}
IO_COLUMNS = {
    "accounts": "account_id",
    "account_names": "account_name",
    "regions": "region",
    "engines": "database_engine",
    "payers": "payer_account_id",
}


def filter_list(df: DataFrame, column: str, values: Iterable[str] | None, exclude: bool = False, keep_nulls: bool = False) -> DataFrame:
    """Include (or exclude) rows whose ``column`` is in ``values``.

    An empty or missing list changes nothing.  NULLs are dropped unless
    ``keep_nulls``.
    """
    chosen = list(values or [])
    if not chosen:
        return df
    hit = F.col(column).isin(*chosen)
    cond = ~hit if exclude else hit
    if keep_nulls:
        cond = cond | F.col(column).isNull()
    return df.filter(F.coalesce(cond, F.lit(False)))


def filter_scope(df: DataFrame, scope: Scope | None, columns: Mapping[str, str]) -> DataFrame:
    """Apply every given scope list to the column ``columns`` maps it to.

    Billing rows know no instance names, so a list of instances leaves them as
    they are."""
    if scope is None:
        return df
    for field, values in scope.values().items():
        if field != "instances" or field in columns:
            df = filter_list(df, columns[field], values)
    return df


def usage_contains(text: str, column: str = "line_item_usage_type") -> Column:
    """Usage-type text filter (case-sensitive), e.g. 'Backup' or 'Extended'."""
    return F.coalesce(F.col(column).contains(text), F.lit(False))


def drill(df: DataFrame, hierarchy: Sequence[str], path: Sequence[str | None], measures: Sequence[Column]) -> DataFrame:
    """Drill down a hierarchy: keep the members chosen so far (``path``, one
    value per level from the top) and group by the next level.

    ``drill(rows, ["engine", "accountname", "dbinstanceidentifier"], ["mysql"], [...])``
    gives the measures per account name within engine 'mysql'.
    """
    if len(path) >= len(hierarchy):
        raise ValueError("path must be shorter than the hierarchy")
    for column, value in zip(hierarchy, path):
        df = df.filter(F.col(column).isNull() if value is None else F.col(column) == F.lit(value))
    level = hierarchy[len(path)]
    return df.groupBy(level).agg(*measures)
