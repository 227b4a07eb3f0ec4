"""Reference SQL (DuckDB dialect) for the billing views and spend reports at
their default parameters (as_of 2024-12-01)."""

NOT_CONTAINER_TASK = "coalesce(line_item_operation, '') NOT IN ('EKSPod-EC2', 'ECSTask-EC2')"

#: Billing periods the cost views keep: as_of's month start minus 7 months.
RECENT_PERIODS = f"""TRY_CAST(billing_period || '-01' AS DATE) >= DATE '2024-05-01'
    AND bill_billing_period_start_date >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
    AND {NOT_CONTAINER_TASK}"""

RUNNING_USAGE = """CASE WHEN line_item_line_item_type IN ('Usage', 'DiscountedUsage', 'SavingsPlanCoveredUsage')
    THEN line_item_usage_amount ELSE 0 END"""

AMORTIZED = """CASE
    WHEN line_item_line_item_type = 'SavingsPlanCoveredUsage' THEN savings_plan_savings_plan_effective_cost
    WHEN line_item_line_item_type = 'SavingsPlanRecurringFee' THEN savings_plan_total_commitment_to_date - savings_plan_used_commitment
    WHEN line_item_line_item_type = 'SavingsPlanNegation' THEN 0
    WHEN line_item_line_item_type = 'SavingsPlanUpfrontFee' THEN 0
    WHEN line_item_line_item_type = 'DiscountedUsage' THEN reservation_effective_cost
    WHEN line_item_line_item_type = 'RIFee' THEN reservation_unused_amortized_upfront_fee_for_billing_period + reservation_unused_recurring_fee
    WHEN line_item_line_item_type = 'Fee' AND reservation_reservation_a_r_n <> '' THEN 0
    WHEN line_item_line_item_type = 'Refund' AND line_item_product_code = 'ComputeSavingsPlans' THEN 0
    ELSE line_item_unblended_cost END"""

COST_LINES = f"""
WITH lines AS (
  SELECT b.*, m.account_name, b.line_item_usage_account_id AS account_id,
    b.product['region'] AS region, b.product['database_engine'] AS database_engine,
    b.bill_payer_account_id AS payer,
    CAST(b.line_item_usage_start_date AS DATE) AS usage_day,
    CAST(date_trunc('month', b.line_item_usage_start_date) AS DATE) AS usage_month,
    b.line_item_unblended_cost AS cost
  FROM billing_items b JOIN account_map m ON m.account_id = b.line_item_usage_account_id
  WHERE b.line_item_product_code = 'AmazonRDS' AND {RECENT_PERIODS}
),
win AS (SELECT * FROM lines WHERE usage_month BETWEEN DATE '2024-10-01' AND DATE '2024-12-01')
"""

MONEY = "CAST({} AS DECIMAL(38,10))"


def _m(expr: str) -> str:
    return MONEY.format(expr)


BILLING_INGEST_SQL = f"""
SELECT billing_period, line_item_usage_account_id, line_item_line_item_type, line_item_usage_type,
  line_item_resource_id, line_item_unblended_cost, product['database_engine'] AS product_engine
FROM billing_items WHERE {RECENT_PERIODS}
"""

AMORTIZED_SPEND_SQL = f"""
SELECT billing_period, bill_payer_account_id, line_item_usage_account_id,
  {_m('sum(line_item_unblended_cost)')} AS unblended_cost,
  {_m(f'sum({AMORTIZED})')} AS amortized_cost,
  {_m('''sum(CASE WHEN line_item_line_item_type = 'SavingsPlanRecurringFee' THEN -savings_plan_amortized_upfront_commitment_for_billing_period
                  WHEN line_item_line_item_type = 'RIFee' THEN -reservation_amortized_upfront_fee_for_billing_period ELSE 0 END)''')} AS ri_sp_trueup,
  {_m('''sum(CASE WHEN line_item_line_item_type = 'SavingsPlanUpfrontFee' THEN line_item_unblended_cost
                  WHEN line_item_line_item_type = 'Fee' AND reservation_reservation_a_r_n <> '' THEN line_item_unblended_cost ELSE 0 END)''')} AS ri_sp_upfront_fees,
  {_m('''sum(CASE WHEN line_item_line_item_type <> 'SavingsPlanNegation' THEN pricing_public_on_demand_cost ELSE 0 END)''')} AS public_cost
FROM billing_items WHERE {RECENT_PERIODS}
GROUP BY 1, 2, 3
"""

PURCHASE_OPTION_MIX_SQL = f"""
SELECT billing_period,
  CASE WHEN savings_plan_savings_plan_a_r_n <> '' THEN 'SavingsPlan'
       WHEN reservation_reservation_a_r_n <> '' THEN 'Reserved'
       WHEN line_item_usage_type LIKE '%Spot%' THEN 'Spot' ELSE 'OnDemand' END AS purchase_option,
  CASE WHEN line_item_line_item_type IN ('Usage', 'DiscountedUsage', 'SavingsPlanCoveredUsage') THEN 'Running_Usage'
       ELSE 'non_usage' END AS charge_category,
  {_m('sum(line_item_unblended_cost)')} AS cost,
  {_m(f'sum({RUNNING_USAGE})')} AS quantity
FROM billing_items WHERE {RECENT_PERIODS}
GROUP BY 1, 2, 3
"""

ADAPTIVE_GRAIN_SPEND_SQL = f"""
SELECT CAST(CASE WHEN date_trunc('month', line_item_usage_start_date) >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
                 THEN date_trunc('day', line_item_usage_start_date)
                 ELSE date_trunc('month', line_item_usage_start_date) END AS DATE) AS usage_date,
  line_item_usage_account_id, {_m('sum(line_item_unblended_cost)')} AS cost
FROM billing_items WHERE {RECENT_PERIODS}
GROUP BY 1, 2
"""

APPROX_RESOURCE_COUNTS_SQL = f"""
SELECT billing_period, line_item_usage_account_id, line_item_product_code, line_item_usage_type,
  count(DISTINCT line_item_resource_id) AS resource_id_count
FROM billing_items WHERE {RECENT_PERIODS}
GROUP BY 1, 2, 3, 4
"""

RESOURCE_USAGE_VIEW_SQL = f"""
SELECT CAST(date_trunc('day', line_item_usage_start_date) AS TIMESTAMP) AS usage_date,
  bill_payer_account_id AS payer_account_id, '{{}}' AS tags_json, line_item_usage_account_id AS linked_account_id,
  bill_billing_entity AS billing_entity, product['product_name'] AS product_name, line_item_resource_id AS resource_id,
  line_item_product_code AS product_code, line_item_operation AS operation, line_item_line_item_type AS charge_type,
  line_item_usage_type AS usage_type, pricing_unit, product['region'] AS region,
  line_item_line_item_description AS item_description, line_item_legal_entity AS legal_entity, pricing_term,
  product['database_engine'] AS database_engine, product['deployment_option'] AS product_deployment_option,
  product_from_location, product['group'] AS product_group, product_instance_type AS instance_type,
  product['instance_type_family'] AS instance_type_family, product['operating_system'] AS platform,
  product_product_family AS product_family, product_servicecode AS service, product['storage'] AS product_storage,
  product_to_location, product['volume_api_name'] AS product_volume_api_name,
  reservation_reservation_a_r_n AS reservation_a_r_n, savings_plan_savings_plan_a_r_n AS savings_plan_a_r_n,
  {_m('sum(savings_plan_savings_plan_effective_cost)')} AS savings_plan_effective_cost,
  {_m('sum(reservation_effective_cost)')} AS reservation_effective_cost,
  {_m('sum(line_item_usage_amount)')} AS usage_quantity,
  {_m('sum(line_item_unblended_cost)')} AS unblended_cost
FROM billing_items
WHERE line_item_usage_start_date >= TIMESTAMPTZ '2024-11-01 00:00:00+00' AND line_item_resource_id <> ''
  AND {NOT_CONTAINER_TASK}
GROUP BY ALL
"""

SPEND_KPIS_SQL = (
    COST_LINES
    + ", kpi AS ("
    + " UNION ALL ".join(
        f"""SELECT '{name}' AS category,
  coalesce({_m(f"sum(cost) FILTER (WHERE billing_period = '2024-10' AND {cond})")}, 0) AS prev_cost,
  coalesce({_m(f"sum(cost) FILTER (WHERE billing_period = '2024-11' AND {cond})")}, 0) AS cur_cost
FROM lines"""
        for name, cond in (
            ("total", "true"),
            ("storage", "line_item_usage_type LIKE '%Storage%'"),
            ("backup", "line_item_usage_type LIKE '%Backup%'"),
            ("instance", "line_item_usage_type LIKE '%InstanceUsage%'"),
        )
    )
    + """)
SELECT category, prev_cost, cur_cost,
  CASE WHEN prev_cost <> 0 THEN CAST(cur_cost - prev_cost AS DOUBLE) / abs(CAST(prev_cost AS DOUBLE)) END AS change
FROM kpi"""
)

TOP_SPENDER_SQL = (
    COST_LINES
    + f"""
SELECT usage_month, region AS group_value, {_m('sum(cost)')} AS cost
FROM win WHERE usage_month = (SELECT max(usage_month) FROM win)
GROUP BY 1, 2 ORDER BY cost DESC, group_value ASC NULLS LAST LIMIT 1"""
)

MONTHLY_SPEND_SQL = COST_LINES + f"\nSELECT usage_month, database_engine AS group_value, {_m('sum(cost)')} AS cost FROM win GROUP BY 1, 2"

ENGINE_SPEND_SHARE_SQL = (
    COST_LINES
    + f"""
SELECT database_engine, cost,
  CASE WHEN total <> 0 THEN 100.0 * CAST(cost AS DOUBLE) / CAST(total AS DOUBLE) END AS share_pct
FROM (SELECT database_engine, {_m('sum(cost)')} AS cost FROM win GROUP BY 1) g, (SELECT sum(cost) AS total FROM win) t
ORDER BY cost DESC"""
)

SPEND_ROLLUP_SQL = (
    COST_LINES
    + f"""
SELECT CASE GROUPING(payer, usage_month, region, account_id, account_name)
         WHEN 0 THEN 'detail' WHEN 7 THEN 'month' ELSE 'total' END AS level,
  payer, usage_month, region, account_id, account_name, {_m('sum(cost)')} AS cost
FROM win
GROUP BY GROUPING SETS ((payer, usage_month, region, account_id, account_name), (payer, usage_month), ())"""
)

SPEND_MOVERS_SQL = (
    COST_LINES
    + f""",
monthly AS (SELECT account_name, usage_month, sum(cost) AS cost FROM win GROUP BY 1, 2),
months AS (SELECT usage_month, dense_rank() OVER (ORDER BY usage_month DESC) AS r FROM (SELECT DISTINCT usage_month FROM monthly)),
pairs AS (
  SELECT account_name, max(CASE WHEN r = 2 THEN cost END) AS prev_cost, max(CASE WHEN r = 1 THEN cost END) AS cur_cost
  FROM monthly JOIN months USING (usage_month) WHERE account_name IS NOT NULL GROUP BY account_name
),
changes AS (
  SELECT *, CAST(cur_cost - prev_cost AS DOUBLE) / abs(CAST(prev_cost AS DOUBLE)) AS change FROM pairs
  WHERE prev_cost IS NOT NULL AND cur_cost IS NOT NULL AND prev_cost <> 0
)
SELECT * FROM (
  SELECT 'top' AS direction, CAST(row_number() OVER (ORDER BY change DESC, account_name) AS INTEGER) AS rank,
    account_name, {_m('prev_cost')} AS prev_cost, {_m('cur_cost')} AS cur_cost, change FROM changes WHERE change > 0)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS direction, CAST(row_number() OVER (ORDER BY change ASC, account_name) AS INTEGER) AS rank,
    account_name, {_m('prev_cost')} AS prev_cost, {_m('cur_cost')} AS cur_cost, change FROM changes WHERE change < 0)
WHERE rank <= 5"""
)

EXTENDED_SUPPORT_SPEND_SQL = (
    COST_LINES
    + f"""
SELECT usage_month, database_engine, payer, account_id, account_name,
  {_m('sum(cost)')} AS cost, {_m('sum(line_item_usage_amount)')} AS usage
FROM win WHERE line_item_usage_type LIKE '%Extended%' GROUP BY 1, 2, 3, 4, 5"""
)

BACKUP_STORAGE_SPEND_SQL = (
    COST_LINES
    + f"""
SELECT usage_month, region, database_engine, {_m('sum(cost)')} AS cost
FROM win WHERE line_item_usage_type LIKE '%Backup%' GROUP BY 1, 2, 3"""
)

USAGE_DETAILS_SQL = (
    COST_LINES
    + f""",
lists AS (
  SELECT line_item_usage_account_id AS acct, CAST(line_item_usage_start_date AS DATE) AS d,
    product['region'] AS lregion, line_item_usage_type AS ut,
    string_agg(DISTINCT line_item_resource_id, ', ' ORDER BY line_item_resource_id) AS resource_ids
  FROM billing_items
  WHERE line_item_product_code = 'AmazonRDS' AND {RECENT_PERIODS}
    AND line_item_usage_start_date >= TIMESTAMPTZ '2024-11-01 00:00:00+00' AND line_item_resource_id <> ''
  GROUP BY 1, 2, 3, 4
)
SELECT usage_month, payer, account_id, account_name, database_engine, region, l.resource_ids, line_item_usage_type,
  {_m(f'sum({RUNNING_USAGE})')} AS quantity, {_m('sum(cost)')} AS cost
FROM win LEFT JOIN lists l
  ON l.acct = win.line_item_usage_account_id AND l.d = win.usage_day AND l.lregion = win.region
 AND l.ut = win.line_item_usage_type
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8"""
)

VCPUS = """CASE WHEN line_item_usage_type LIKE '%micro%' THEN 1 WHEN line_item_usage_type LIKE '%small%' THEN 2
  WHEN line_item_usage_type LIKE '%medium%' THEN 2 WHEN line_item_usage_type LIKE '%large%' THEN 2
  WHEN line_item_usage_type LIKE '%xlarge%' THEN 4 WHEN line_item_usage_type LIKE '%2xlarge%' THEN 8
  WHEN line_item_usage_type LIKE '%3xlarge%' THEN 12 WHEN line_item_usage_type LIKE '%4xlarge%' THEN 16
  WHEN line_item_usage_type LIKE '%6xlarge%' THEN 24 WHEN line_item_usage_type LIKE '%8xlarge%' THEN 32
  WHEN line_item_usage_type LIKE '%12xlarge%' THEN 48 WHEN line_item_usage_type LIKE '%16xlarge%' THEN 64
  WHEN line_item_usage_type LIKE '%24xlarge%' THEN 96 WHEN line_item_usage_type LIKE '%32xlarge%' THEN 128
  WHEN line_item_usage_type LIKE '%48xlarge%' THEN 192 ELSE 0 END"""

INSTANCE_UNIT_COSTS_SQL = (
    COST_LINES
    + f""",
rows AS (
  SELECT product_instance_type, billing_period, {_m('sum(cost)')} AS cost, {_m(f'sum({RUNNING_USAGE})')} AS quantity,
    avg({VCPUS}) AS avg_vcpus
  FROM win WHERE line_item_usage_type LIKE '%InstanceUsage%' GROUP BY 1, 2
),
kept AS (
  SELECT product_instance_type FROM rows GROUP BY 1
  ORDER BY sum(cost) DESC, product_instance_type ASC NULLS LAST LIMIT 2500
)
SELECT product_instance_type, billing_period, cost, quantity,
  CASE WHEN quantity <> 0 THEN CAST(cost AS DOUBLE) / CAST(quantity AS DOUBLE) END AS cost_per_hour, avg_vcpus
FROM rows SEMI JOIN kept ON rows.product_instance_type IS NOT DISTINCT FROM kept.product_instance_type"""
)

TOP_USAGE_TYPES_SQL = (
    COST_LINES
    + f"""
SELECT line_item_usage_type, {_m('sum(cost)')} AS cost, count(database_engine) AS engine_rows
FROM lines WHERE usage_day BETWEEN DATE '2024-11-02' AND DATE '2024-12-01'
GROUP BY 1 ORDER BY cost DESC, line_item_usage_type"""
)

DAILY_AMORTIZED_SPEND_SQL = (
    COST_LINES
    + f"""
SELECT usage_day, account_name AS dimension_value, {_m(f'sum({AMORTIZED})')} AS amortized_cost
FROM lines WHERE usage_day BETWEEN DATE '2024-11-02' AND DATE '2024-12-01'
GROUP BY 1, 2 ORDER BY 1"""
)

AVERAGE_DAILY_SPEND_SQL = (
    COST_LINES
    + f""",
m AS (
  SELECT usage_month, {_m('sum(cost)')} AS cost, count(DISTINCT usage_day) AS days
  FROM lines WHERE usage_day BETWEEN DATE '2024-10-01' AND DATE '2024-11-30' GROUP BY 1
),
a AS (SELECT *, CASE WHEN days > 0 THEN CAST(cost AS DOUBLE) / days END AS daily_avg FROM m)
SELECT usage_month, cost, days, daily_avg,
  daily_avg >= (min(daily_avg) OVER () + max(daily_avg) OVER ()) / 2 AS high
FROM a ORDER BY usage_month DESC"""
)

EXTENDED_SUPPORT_BY_PERIOD_SQL = (
    COST_LINES
    + f"""
SELECT billing_period, {_m('sum(cost)')} AS cost FROM lines WHERE line_item_usage_type LIKE '%Extended%'
GROUP BY 1 ORDER BY 1"""
)

EXTENDED_SUPPORT_LINES_SQL = (
    COST_LINES
    + f""",
lists AS (
  SELECT line_item_usage_account_id AS acct, CAST(line_item_usage_start_date AS DATE) AS d,
    product['region'] AS lregion, line_item_usage_type AS ut,
    string_agg(DISTINCT line_item_resource_id, ', ' ORDER BY line_item_resource_id) AS resource_ids
  FROM billing_items
  WHERE line_item_product_code = 'AmazonRDS' AND {RECENT_PERIODS}
    AND line_item_usage_start_date >= TIMESTAMPTZ '2024-11-01 00:00:00+00' AND line_item_resource_id <> ''
  GROUP BY 1, 2, 3, 4
)
SELECT usage_day, account_id, account_name, payer, database_engine, region, l.resource_ids, line_item_usage_type,
  {_m('sum(cost)')} AS cost
FROM win LEFT JOIN lists l
  ON l.acct = win.line_item_usage_account_id AND l.d = win.usage_day AND l.lregion = win.region
 AND l.ut = win.line_item_usage_type
WHERE line_item_usage_type LIKE '%Extended%'
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
ORDER BY usage_day DESC"""
)
