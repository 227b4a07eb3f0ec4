"""Declared schemas of the delivered files.

Collected inventory arrives as JSON lines whose keys use the source API's
mixed case (``DBInstanceIdentifier``, ``TagList`` with ``Key``/``Value``),
while the curated tables use lower-case names.  Spark's JSON reader matches
keys exactly, so a lower-case schema would silently read NULLs: the schemas
here are declared in source case and renamed after reading.  Partition values
(payer id, year, month, day) are declared as text so that leading zeros stay.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
B = T.BooleanType()

#: Source-case key and type of each instance attribute, in table order.
INSTANCE_FIELDS = [
    ("DBInstanceIdentifier", S),
    ("DBInstanceClass", S),
    ("Engine", S),
    ("EngineVersion", S),
    ("DBInstanceStatus", S),
    ("DBInstanceArn", S),
    ("DbiResourceId", S),
    ("DBClusterIdentifier", S),
    ("Endpoint", S),
    ("DBSecurityGroups", S),
    ("DBParameterGroups", S),
    ("AllocatedStorage", I),
    ("MaxAllocatedStorage", I),
    ("BackupRetentionPeriod", I),
    ("InstanceCreateTime", S),
    ("LatestRestorableTime", S),
    ("PreferredBackupWindow", S),
    ("PreferredMaintenanceWindow", S),
    ("LicenseModel", S),
    ("DatabaseInsightsMode", S),
    ("MultiAZ", B),
    ("AutoMinorVersionUpgrade", B),
    ("PubliclyAccessible", B),
    ("StorageEncrypted", B),
    ("PerformanceInsightsEnabled", B),
    ("DeletionProtection", B),
    ("CACertificateIdentifier", S),
    ("CertificateDetails", T.StructType([T.StructField("ValidTill", S)])),
    ("ReadReplicaSourceDBInstanceIdentifier", S),
    ("TagList", T.ArrayType(T.StructType([T.StructField("Key", S), T.StructField("Value", S)]))),
    ("accountid", S),
    ("region", S),
    ("collection_date", S),
]

SNAPSHOT_PARTITIONS = ["payer_id", "year", "month", "day"]


def source_schema(fields: list[tuple[str, T.DataType]], partitions: list[str] = SNAPSHOT_PARTITIONS) -> T.StructType:
    """JSON schema in source case plus text partition columns."""
    return T.StructType(
        [T.StructField(name, dtype) for name, dtype in fields] + [T.StructField(p, S) for p in partitions]
    )


def lower_type(dtype: T.DataType) -> T.DataType:
    """The same type with every nested struct field name lower-cased."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name.lower(), lower_type(f.dataType), f.nullable) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(lower_type(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, lower_type(dtype.valueType), dtype.valueContainsNull)
    return dtype


#: Raw pending-maintenance responses, one per account, region and run.
MAINTENANCE_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("account_id", S),
        T.StructField("payer_id", S),
        T.StructField("region", S),
        T.StructField("collection_date", S),
        T.StructField(
            "PendingMaintenanceActions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("ResourceIdentifier", S),
                        T.StructField(
                            "PendingMaintenanceActionDetails",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("Action", S),
                                        T.StructField("Description", S),
                                        T.StructField("CurrentApplyDate", S),
                                        T.StructField("AutoAppliedAfterDate", S),
                                        T.StructField("ForcedApplyDate", S),
                                        T.StructField("OptInStatus", S),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

#: Flattened maintenance actions, as stored (lower-case, text partitions).
MAINTENANCE_ACTION_COLUMNS = [
    "resourceidentifier",
    "action",
    "description",
    "region",
    "accountid",
    "collection_date",
    "currentapplydate",
    "autoappliedafterdate",
    "forcedapplydate",
    "optinstatus",
    "payer_id",
    "year",
    "month",
    "day",
]

MAINTENANCE_ACTION_SCHEMA = T.StructType([T.StructField(c, S) for c in MAINTENANCE_ACTION_COLUMNS])

#: Folder levels of stored maintenance actions; the account is the last level
#: so that a rerun for one account replaces only that account's day.
MAINTENANCE_PARTITIONS = ["payer_id", "year", "month", "day", "accountid"]

#: Folder levels of the maintenance history.  Accounts have no folders of their
#: own here, so that their number grows with the days only.
HISTORY_PARTITIONS = ["year", "month", "day", "delivery"]


#: Declared schemas (Spark DDL) of the curated input tables.  Reading with a
#: declared schema skips footer inference and keeps the column types stable;
#: a column missing from the files reads as NULL.
TABLE_SCHEMAS = {
    "db_instances": (
        "dbinstanceidentifier string, dbinstanceclass string, engine string, engineversion string, "
        "dbinstancestatus string, dbinstancearn string, dbiresourceid string, dbclusteridentifier string, "
        "endpoint string, dbsecuritygroups string, dbparametergroups string, allocatedstorage int, "
        "maxallocatedstorage int, backupretentionperiod int, instancecreatetime string, "
        "latestrestorabletime string, preferredbackupwindow string, preferredmaintenancewindow string, "
        "licensemodel string, databaseinsightsmode string, multiaz boolean, "
        "autominorversionupgrade boolean, publiclyaccessible boolean, storageencrypted boolean, "
        "performanceinsightsenabled boolean, deletionprotection boolean, cacertificateidentifier string, "
        "certificatedetails struct<validtill:string>, readreplicasourcedbinstanceidentifier string, "
        "taglist array<struct<key:string,value:string>>, accountid string, region string, "
        "collection_date string, payer_id string, year string, month string, day string"
    ),
    "db_clusters": (
        "accountid string, region string, dbclusteridentifier string, dbclusterresourceid string, "
        "engine string, dbclustermembers array<struct<dbinstanceidentifier:string>>, "
        "collection_date string, payer_id string, year string, month string, day string"
    ),
    "db_snapshots": (
        "accountid string, dbinstanceidentifier string, dbsnapshotidentifier string, "
        "dbsnapshotarn string, snapshotcreatetime string, originalsnapshotcreatetime string, "
        "snapshottype string, snapshottarget string, status string, vpcid string, encrypted boolean, "
        "collection_date string, region string, payer_id string, year string, month string, day string"
    ),
    "cluster_snapshots": (
        "dbclustersnapshotidentifier string, dbclusteridentifier string, availabilityzones array<string>, "
        "snapshotcreatetime string, engine string, enginemode string, allocatedstorage int, "
        "status string, port int, vpcid string, clustercreatetime string, masterusername string, "
        "engineversion string, licensemodel string, snapshottype string, percentprogress int, "
        "storageencrypted boolean, kmskeyid string, dbclustersnapshotarn string, "
        "iamdatabaseauthenticationenabled boolean, taglist array<struct<key:string,value:string>>, "
        "dbclusterresourceid string, accountid string, collection_date string, region string, "
        "sourcedbclustersnapshotarn string, storagetype string, storagethroughput int, payer_id string, "
        "year string, month string, day string"
    ),
    "maintenance_actions": (
        "resourceidentifier string, action string, description string, region string, accountid string, "
        "collection_date string, currentapplydate string, autoappliedafterdate string, "
        "forcedapplydate string, optinstatus string, payer_id string, year string, month string, "
        "day string"
    ),
    "maintenance_responses": (
        "account_id string, payer_id string, region string, collection_date string, "
        "PendingMaintenanceActions array<struct<ResourceIdentifier:string,PendingMaintenanceActionDetails:array<struct<Action:string,Description:string,CurrentApplyDate:string,AutoAppliedAfterDate:string,ForcedApplyDate:string,OptInStatus:string>>>>"
    ),
    "engine_versions": (
        "engine string, engineversion string, majorengineversion string, status string, "
        "supportslimitlessdatabase boolean"
    ),
    "major_versions": (
        "engine string, majorengineversion string, "
        "supportedenginelifecycles array<struct<lifecyclesupportname:string,lifecyclesupportstartdate:timestamp,lifecyclesupportenddate:timestamp>>"
    ),
    "organization": (
        "id string, name string"
    ),
    "account_map": (
        "account_id string, account_name string"
    ),
    "billing_items": (
        "billing_period string, bill_billing_period_start_date timestamp, bill_payer_account_id string, "
        "bill_invoice_id string, bill_billing_entity string, line_item_usage_start_date timestamp, "
        "line_item_usage_account_id string, line_item_usage_account_name string, "
        "line_item_line_item_type string, line_item_product_code string, line_item_usage_type string, "
        "line_item_operation string, line_item_resource_id string, "
        "line_item_line_item_description string, line_item_availability_zone string, "
        "line_item_legal_entity string, pricing_unit string, pricing_term string, "
        "product map<string,string>, product_region_code string, product_servicecode string, "
        "product_product_family string, product_instance_type string, product_from_location string, "
        "product_to_location string, reservation_reservation_a_r_n string, "
        "savings_plan_savings_plan_a_r_n string, line_item_usage_amount decimal(24,10), "
        "line_item_unblended_cost decimal(24,10), pricing_public_on_demand_cost decimal(24,10), "
        "reservation_effective_cost decimal(24,10), "
        "reservation_unused_amortized_upfront_fee_for_billing_period decimal(24,10), "
        "reservation_unused_recurring_fee decimal(24,10), "
        "reservation_amortized_upfront_fee_for_billing_period decimal(24,10), "
        "savings_plan_savings_plan_effective_cost decimal(24,10), "
        "savings_plan_total_commitment_to_date decimal(24,10), "
        "savings_plan_used_commitment decimal(24,10), "
        "savings_plan_amortized_upfront_commitment_for_billing_period decimal(24,10)"
    ),
}

#: Published cluster membership.
MEMBERSHIP_SCHEMA = "accountid string, region string, dbclusteridentifier string, dbinstanceidentifier string"
