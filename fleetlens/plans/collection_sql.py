"""Reference SQL (DuckDB dialect) for the maintenance collection job."""

#: Saved responses flattened to one row per resource and action detail.
FLATTENED_RESPONSES = """
WITH resources AS (
  SELECT account_id, payer_id, region, collection_date, unnest(PendingMaintenanceActions) AS r
  FROM maintenance_responses
),
details AS (
  SELECT account_id, payer_id, region, collection_date, r.ResourceIdentifier AS resourceidentifier,
    unnest(r.PendingMaintenanceActionDetails) AS d
  FROM resources
),
new_rows AS (
  SELECT resourceidentifier, d.Action AS action, d.Description AS description, region, account_id AS accountid,
    collection_date, d.CurrentApplyDate AS currentapplydate, d.AutoAppliedAfterDate AS autoappliedafterdate,
    d.ForcedApplyDate AS forcedapplydate, d.OptInStatus AS optinstatus, payer_id,
    substr(collection_date, 1, 4) AS year, substr(collection_date, 6, 2) AS month, substr(collection_date, 9, 2) AS day
  FROM details
)
"""

MAINTENANCE_COLLECTION_SQL = FLATTENED_RESPONSES + "SELECT * FROM new_rows"
