"""Access to the curated input tables of a fleet.

Each input table is Parquet under one root folder, named ``<table>.parquet``
(a single file or a folder of part files, possibly partitioned).  Reading is
lazy: nothing is scanned until a job runs, and Catalyst prunes the columns and
pushes the filters each job needs into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.filters import Scope
from fleetlens.session import ensure_utc
from fleetlens.sources.schemas import MEMBERSHIP_SCHEMA, TABLE_SCHEMAS

INSTANCES = "db_instances"
CLUSTERS = "db_clusters"
INSTANCE_SNAPSHOTS = "db_snapshots"
CLUSTER_SNAPSHOTS = "cluster_snapshots"
MAINTENANCE_ACTIONS = "maintenance_actions"
MAINTENANCE_RESPONSES = "maintenance_responses"
ENGINE_VERSIONS = "engine_versions"
MAJOR_VERSIONS = "major_versions"
ORGANIZATION = "organization"
ACCOUNT_MAP = "account_map"
BILLING_ITEMS = "billing_items"

TABLE_NAMES = (
    INSTANCES,
    CLUSTERS,
    INSTANCE_SNAPSHOTS,
    CLUSTER_SNAPSHOTS,
    MAINTENANCE_ACTIONS,
    MAINTENANCE_RESPONSES,
    ENGINE_VERSIONS,
    MAJOR_VERSIONS,
    ORGANIZATION,
    ACCOUNT_MAP,
    BILLING_ITEMS,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class FleetTables:
    """Lazy handles on the eleven input tables under ``root``."""

    spark: SparkSession
    root: str
    declared: bool = True
    #: Inventory tables are stored in year/month/day folders of the collection
    #: day of their rows; day windows then prune folders as well.
    day_partitions: bool = False
    #: Report filters (accounts, names, regions, engines, payers, tag) applied
    #: to the rows every report reads.
    scope: Scope | None = None
    #: Published cluster membership (see ``fleetlens.plans.refresh.publish_membership``);
    #: when set, reports read it instead of deriving membership from all cluster history.
    membership_path: str | None = None

    @classmethod
    def of(cls, spark: SparkSession, root: "str | FleetTables") -> "FleetTables":
        """``root`` itself when it is already a configured :class:`FleetTables`,
        else the tables under the folder ``root``."""
        return root if isinstance(root, FleetTables) else cls(spark, root)

    def __post_init__(self) -> None:
        ensure_utc(self.spark)

    def table(self, name: str) -> DataFrame:
        """Read one table; with ``declared`` the schema comes from
        :data:`TABLE_SCHEMAS` instead of the file footers."""
        reader = self.spark.read
        if self.declared and name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(table_path(self.root, name))

    @property
    def instances(self) -> DataFrame:
        return self.table(INSTANCES)

    @property
    def clusters(self) -> DataFrame:
        return self.table(CLUSTERS)

    @property
    def membership_source(self) -> DataFrame:
        """Where cluster membership comes from: the published membership table
        when configured, else the cluster table."""
        if self.membership_path:
            return self.spark.read.schema(MEMBERSHIP_SCHEMA).parquet(self.membership_path)
        return self.clusters

    @property
    def instance_snapshots(self) -> DataFrame:
        return self.table(INSTANCE_SNAPSHOTS)

    @property
    def cluster_snapshots(self) -> DataFrame:
        return self.table(CLUSTER_SNAPSHOTS)

    @property
    def maintenance_actions(self) -> DataFrame:
        return self.table(MAINTENANCE_ACTIONS)

    @property
    def maintenance_responses(self) -> DataFrame:
        return self.table(MAINTENANCE_RESPONSES)

    @property
    def engine_versions(self) -> DataFrame:
        return self.table(ENGINE_VERSIONS)

    @property
    def major_versions(self) -> DataFrame:
        return self.table(MAJOR_VERSIONS)

    @property
    def organization(self) -> DataFrame:
        return self.table(ORGANIZATION)

    @property
    def account_map(self) -> DataFrame:
        return self.table(ACCOUNT_MAP)

    @property
    def billing_items(self) -> DataFrame:
        return self.table(BILLING_ITEMS)
