"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

Each constant is a complete statement over the raw inputs registered as views
under their own names (deposits, withdrawals, fees, counterparties, companies,
corporate_groups, json_exports, rate_feeds, rate_points). They restate the
rules plainly (a brute-force as-of join, window de-duplication) and serve as
an independent check of the Spark jobs in the tests.
"""

# The shared chain: replay-free facts, instants, decoded rates, the as-of match,
# FX reasons, priced facts, counterparty resolution, resolved transactions, fee
# totals, the money-flow fact and the edges.
WAREHOUSE_CHAIN = r"""
WITH
txn_raw AS (
    SELECT 'deposit' AS stream, 'Deposit' AS txn_type, 'inflow' AS direction, transaction_id,
           deal_id_dc_id AS dc_id, counterparty AS counterparty_id, tx_date, tx_time, tx_currency,
           tx_value_ccy, landed_at
    FROM deposits
    UNION ALL
    SELECT 'withdrawal', 'Withdrawal', 'outflow', transaction_id, deal_id_dc_id, counterparty, tx_date,
           tx_time, tx_currency, tx_value_ccy, landed_at
    FROM withdrawals
),
txn AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY stream, transaction_id ORDER BY landed_at) AS rn
        FROM txn_raw
    ) WHERE rn = 1
),
txn_fact AS (
    SELECT stream, transaction_id AS fact_id, txn_type, CAST(NULL AS VARCHAR) AS link_id,
           tx_currency AS currency, tx_value_ccy AS amount,
           CASE WHEN regexp_full_match(tx_time, '([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.[0-9]{1,3})?')
                THEN epoch_ms(CAST(CAST(tx_date AS DATE) AS TIMESTAMP))
                     + CAST(substr(tx_time, 1, 2) AS BIGINT) * 3600000
                     + CAST(substr(tx_time, 4, 2) AS BIGINT) * 60000
                     + CAST(substr(tx_time, 7, 2) AS BIGINT) * 1000
                     + CASE WHEN length(tx_time) > 8 THEN CAST(rpad(substr(tx_time, 10), 3, '0') AS BIGINT) ELSE 0 END
           END AS instant_ms,
           CAST(date_trunc('month', tx_date) AS DATE) AS month,
           direction, dc_id, counterparty_id
    FROM txn
),
fee AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY fee_id ORDER BY landed_at) AS rn FROM fees
    ) WHERE rn = 1
),
fee_fact AS (
    SELECT 'fee' AS stream, fee_id AS fact_id, fee_type AS txn_type, link_id, fee_currency AS currency,
           fee_amount_ccy AS amount, epoch_ms(fee_date) AS instant_ms, CAST(NULL AS DATE) AS month,
           CAST(NULL AS VARCHAR) AS direction, CAST(NULL AS BIGINT) AS dc_id,
           CAST(NULL AS VARCHAR) AS counterparty_id
    FROM fee
),
fact AS (SELECT * FROM txn_fact UNION ALL SELECT * FROM fee_fact),
pts AS (
    SELECT p.currency, p.feed_id, p.ordinal,
           CAST(p.point[list_position(f.meta.tuple.fieldOrder, 'rateId')] AS BIGINT) AS rate_id,
           CAST(p.point[list_position(f.meta.tuple.fieldOrder, 'validFromEpochMs')] AS BIGINT) AS valid_from_ms,
           CAST(p.point[list_position(f.meta.tuple.fieldOrder, 'validTillEpochMs')] AS BIGINT) AS valid_till_ms,
           CAST(CAST(trim(trim(p.point[list_position(f.meta.tuple.fieldOrder, 'rateStr')]), '"') AS DECIMAL(38, 18)) AS DOUBLE) AS rate,
           CAST(p.point[list_position(f.meta.tuple.fieldOrder, 'rateMantissaE10')] AS BIGINT) AS rate_mantissa_e10
    FROM rate_points p JOIN rate_feeds f USING (feed_id)
),
latest_start AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, valid_from_ms ORDER BY feed_id DESC, ordinal DESC) AS rn
        FROM pts
    ) WHERE rn = 1
),
coverage AS (
    SELECT min(meta.coverage.fromEpochMs) AS cov_from, max(meta.coverage.tillEpochMs) AS cov_till FROM rate_feeds
),
known AS (SELECT DISTINCT unnest(series_keys) AS code FROM rate_feeds),
asof_pick AS (
    SELECT f.*, g.rate_id AS g_id, g.valid_from_ms AS g_from, g.valid_till_ms AS g_till, g.rate AS g_rate
    FROM fact f ASOF LEFT JOIN latest_start g
      ON f.currency = g.currency AND f.instant_ms >= g.valid_from_ms
),
matched AS (
    SELECT * EXCLUDE (g_id, g_from, g_till, g_rate),
           CASE WHEN instant_ms < g_till THEN g_id END AS m_id,
           CASE WHEN instant_ms < g_till THEN g_from END AS m_from,
           CASE WHEN instant_ms < g_till THEN g_till END AS m_till,
           CASE WHEN instant_ms < g_till THEN g_rate END AS m_rate
    FROM asof_pick
),
reasoned AS (
    SELECT m.*,
           CASE WHEN currency IS NULL THEN 'fx_missing_currency'
                WHEN instant_ms IS NULL THEN 'fx_missing_instant'
                WHEN currency = 'GBP' THEN NULL
                WHEN currency NOT IN (SELECT code FROM known) THEN 'fx_unknown_currency'
                WHEN instant_ms < c.cov_from OR instant_ms >= c.cov_till THEN 'fx_out_of_coverage'
                WHEN m_id IS NULL THEN 'fx_no_rate_point'
           END AS fx_quarantine_reason
    FROM matched m CROSS JOIN coverage c
),
rated AS (
    SELECT * EXCLUDE (m_id, m_from, m_till, m_rate),
           CASE WHEN fx_quarantine_reason IS NULL THEN (CASE WHEN currency = 'GBP' THEN 1.0 ELSE m_rate END) END AS fx_rate,
           CASE WHEN fx_quarantine_reason IS NULL AND currency <> 'GBP' THEN m_id END AS fx_rate_id
    FROM reasoned
),
priced AS (
    SELECT * EXCLUDE (fx_quarantine_reason), amount * fx_rate AS gbp_amount
    FROM rated WHERE fx_quarantine_reason IS NULL AND amount IS NOT NULL
),
quarantine AS (
    SELECT * EXCLUDE (fx_quarantine_reason, fx_rate, fx_rate_id),
           coalesce(fx_quarantine_reason, 'amount_missing') AS quarantine_reason
    FROM rated WHERE fx_quarantine_reason IS NOT NULL OR amount IS NULL
),
cp_resolved AS (
    SELECT c.cp_id, c.cp_name, coalesce(c.group_id, co.relationships.parentGroup.value) AS group_id,
           c.dc_id, c.group_id AS own_group_id
    FROM counterparties c LEFT JOIN companies co ON c.dc_id = co.dcId
),
company_key AS (
    SELECT TRY_CAST(dcId AS BIGINT) AS k, dcId, relationships.parentGroup.value AS parent_group,
           registration.legalName AS legal_name
    FROM companies
),
resolution AS (
    SELECT p.*, ck.dcId AS focal_company_id, ck.parent_group AS focal_group_id,
           coalesce(cp.group_id, cp.cp_id) AS counterpart_id, cp.group_id IS NOT NULL AS counterpart_is_group,
           CASE WHEN ck.dcId IS NULL THEN 'company_unknown' WHEN cp.cp_id IS NULL THEN 'counterparty_unknown' END AS resolve_reason
    FROM priced p
    LEFT JOIN company_key ck ON p.dc_id = ck.k
    LEFT JOIN cp_resolved cp ON p.counterparty_id = cp.cp_id
    WHERE p.stream <> 'fee'
),
resolved AS (SELECT * EXCLUDE (resolve_reason) FROM resolution WHERE resolve_reason IS NULL),
fee_total AS (
    SELECT txn_type, link_id, count(*) AS fee_count, sum(gbp_amount) AS fee_gbp
    FROM priced WHERE stream = 'fee' GROUP BY txn_type, link_id
),
flow_base AS (
    SELECT r.focal_group_id, r.focal_company_id, r.counterpart_id, bool_or(r.counterpart_is_group) AS counterpart_is_group,
           r.direction, r.month, sum(r.gbp_amount) AS gbp_volume, count(*) AS txn_count,
           coalesce(sum(f.fee_gbp), 0.0) AS gbp_fee_revenue
    FROM resolved r LEFT JOIN fee_total f ON r.txn_type = f.txn_type AND r.fact_id = f.link_id
    GROUP BY r.focal_group_id, r.focal_company_id, r.counterpart_id, r.direction, r.month
),
money_flow AS (
    SELECT *,
           list_sort(list_distinct(list_filter([
               CASE WHEN direction = 'inflow' THEN 'deposits' ELSE 'withdrawals' END,
               'companies.json', 'groups.json',
               CASE WHEN gbp_fee_revenue > 0 THEN 'fees' END,
               CASE WHEN NOT counterpart_is_group THEN 'counterparty' END], lambda x: x IS NOT NULL))) AS source
    FROM flow_base
),
edge AS (
    SELECT CASE WHEN direction = 'inflow' THEN counterpart_id ELSE focal_group_id END AS source_node_id,
           CASE WHEN direction = 'inflow' THEN focal_group_id ELSE counterpart_id END AS target_node_id,
           direction, focal_group_id, focal_company_id, co.registration.legalName AS focal_company_name,
           counterpart_id, counterpart_is_group, month, CAST(year(month) AS INTEGER) AS year,
           gbp_volume, txn_count, gbp_fee_revenue, source
    FROM money_flow mf LEFT JOIN companies co ON mf.focal_company_id = co.dcId
),
entity AS (
    SELECT groupId AS entity_id, 'group' AS entity_kind, profile.displayName AS name, groupId AS group_id,
           false AS is_standalone, 'circle' AS node_shape, ['groups.json'] AS source
    FROM corporate_groups
    UNION ALL
    SELECT dcId, 'company', registration.legalName, relationships.parentGroup.value, false,
           CAST(NULL AS VARCHAR), ['companies.json']
    FROM companies
    UNION ALL
    SELECT cp_id, 'counterparty', cp_name, group_id, group_id IS NULL,
           CASE WHEN group_id IS NULL THEN 'diamond' END,
           CASE WHEN own_group_id IS NOT NULL THEN ['counterparty', 'groups.json']
                WHEN dc_id IS NOT NULL THEN ['companies.json', 'counterparty']
                ELSE ['counterparty'] END
    FROM cp_resolved
),
endpoint AS (
    SELECT DISTINCT node_id FROM (
        SELECT focal_group_id AS node_id FROM money_flow UNION ALL SELECT counterpart_id FROM money_flow
    )
),
node AS (
    SELECT entity_id AS node_id, name, entity_kind AS node_kind, node_shape, is_standalone, group_id, source
    FROM entity WHERE node_shape IS NOT NULL AND entity_id IN (SELECT node_id FROM endpoint)
)
"""

MONEY_FLOW = WAREHOUSE_CHAIN + "SELECT * FROM money_flow"

DIRECTED_TRANSACTIONS = WAREHOUSE_CHAIN + """
SELECT txn_type, direction, transaction_id, dc_id, counterparty_id, CAST(tx_date AS DATE) AS tx_date, tx_time,
       tx_currency, tx_value_ccy, CAST(date_trunc('month', tx_date) AS DATE) AS month
FROM txn
"""

SETTLEMENT_INSTANT = WAREHOUSE_CHAIN + "SELECT stream, fact_id, instant_ms FROM fact"

RATE_SERIES_INGEST = WAREHOUSE_CHAIN + """
SELECT currency, feed_id, ordinal, rate_id, valid_from_ms, valid_till_ms, rate, rate_mantissa_e10 FROM pts
"""

RATE_DIMENSION = WAREHOUSE_CHAIN + """
SELECT currency, rate_id, valid_from_ms, valid_till_ms, make_timestamp(valid_from_ms * 1000) AS valid_from,
       make_timestamp(valid_till_ms * 1000) AS valid_till, rate
FROM pts
"""

FX_ASOF_MATCH = WAREHOUSE_CHAIN + """
SELECT stream, fact_id, currency, instant_ms, m_id AS rate_id, m_from AS valid_from_ms, m_till AS valid_till_ms,
       m_rate AS rate
FROM matched WHERE currency IS NOT NULL AND currency <> 'GBP' AND instant_ms IS NOT NULL
"""

FX_REASON = WAREHOUSE_CHAIN + """
SELECT stream, fact_id, currency, instant_ms, fx_rate_id, fx_rate, fx_quarantine_reason FROM rated
"""

GBP_CONVERT = WAREHOUSE_CHAIN + """
SELECT stream, fact_id, txn_type, link_id, currency, amount, instant_ms, month, fx_rate_id, fx_rate, gbp_amount
FROM priced
"""

QUARANTINE_SPLIT = WAREHOUSE_CHAIN + """
SELECT stream, fact_id, txn_type, link_id, currency, amount, instant_ms, quarantine_reason FROM quarantine
"""

FACT_RATE_ATTACH = WAREHOUSE_CHAIN + """
SELECT t.txn_type, t.transaction_id, t.dc_id, t.counterparty_id, t.tx_currency, t.tx_value_ccy,
       CAST(date_trunc('month', t.tx_date) AS DATE) AS month, r.fx_rate_id, r.fx_rate, r.fx_quarantine_reason
FROM txn t JOIN rated r ON r.stream = t.stream AND r.fact_id = t.transaction_id
"""

UNIQUE_KEYS = """
SELECT 'deposit' AS stream, transaction_id AS key, count(*) AS rows,
       count(DISTINCT (operator_entity, transaction_type, deal_id_dc_id, account_id, tx_date, tx_time, tx_currency,
                       tx_value_ccy, counterparty, tx_month, scheme)) AS distinct_rows
FROM deposits GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'withdrawal', transaction_id, count(*),
       count(DISTINCT (operator_entity, transaction_type, deal_id_dc_id, account_id, tx_date, tx_time, tx_currency,
                       tx_value_ccy, counterparty, tx_month, scheme))
FROM withdrawals GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'fee', fee_id, count(*),
       count(DISTINCT (fee_type, fee_date, fee_detail, fee_amount_ccy, fee_currency, link_id))
FROM fees GROUP BY fee_id HAVING count(*) > 1
"""

COUNTERPARTY_RESOLVE = WAREHOUSE_CHAIN + """
SELECT cp_id, cp_name, group_id, group_id IS NULL AS is_standalone,
       CASE WHEN group_id IS NULL THEN 'diamond' END AS node_shape
FROM cp_resolved
"""

ENTITY_DIMENSION = WAREHOUSE_CHAIN + """
SELECT entity_id, entity_kind, name, group_id, is_standalone, node_shape, source FROM entity
"""

TRANSACTION_RESOLVE = WAREHOUSE_CHAIN + """
SELECT txn_type, fact_id AS transaction_id, direction, month, gbp_amount, focal_group_id, focal_company_id,
       counterpart_id, counterpart_is_group
FROM resolved
"""

FEE_ATTACH = WAREHOUSE_CHAIN + """
SELECT r.txn_type, r.fact_id AS transaction_id, coalesce(f.fee_count, 0) AS fee_count,
       coalesce(f.fee_gbp, 0.0) AS fee_gbp
FROM resolved r LEFT JOIN fee_total f ON r.txn_type = f.txn_type AND r.fact_id = f.link_id
"""

PROVENANCE_TAGS = WAREHOUSE_CHAIN + """
SELECT 'entity' AS row_kind, entity_kind || ':' || entity_id AS row_id, list_sort(list_distinct(source)) AS source
FROM entity
UNION ALL
SELECT 'flow', concat_ws('|', coalesce(focal_group_id, ''), coalesce(focal_company_id, ''),
                         coalesce(counterpart_id, ''), direction, strftime(month, '%Y-%m-%d')),
       source
FROM money_flow
"""

EDGE_ENDPOINTS = WAREHOUSE_CHAIN + "SELECT node_id FROM endpoint"

GRAPH_NODES = WAREHOUSE_CHAIN + "SELECT * FROM node"

GRAPH_EDGES = WAREHOUSE_CHAIN + "SELECT * FROM edge"

GROUP_TO_GROUP = WAREHOUSE_CHAIN + """
SELECT source_node_id, target_node_id, direction, focal_group_id, focal_company_id, counterpart_id, month,
       gbp_volume, txn_count, gbp_fee_revenue
FROM edge WHERE counterpart_is_group
"""

STAR_EDGES = WAREHOUSE_CHAIN + """
SELECT focal_group_id, source_node_id, target_node_id, direction, counterpart_id,
       bool_or(counterpart_is_group) AS counterpart_is_group, sum(gbp_volume) AS gbp_volume,
       sum(txn_count) AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue
FROM edge GROUP BY focal_group_id, source_node_id, target_node_id, direction, counterpart_id
"""

TOP_COUNTERPARTS = WAREHOUSE_CHAIN + """,
star AS (
    SELECT focal_group_id, source_node_id, target_node_id, direction, counterpart_id,
           bool_or(counterpart_is_group) AS counterpart_is_group, sum(gbp_volume) AS gbp_volume,
           sum(txn_count) AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue
    FROM edge GROUP BY focal_group_id, source_node_id, target_node_id, direction, counterpart_id
),
ranked AS (
    SELECT focal_group_id, counterpart_id,
           row_number() OVER (PARTITION BY focal_group_id ORDER BY sum(gbp_volume) DESC, counterpart_id) AS cp_rank
    FROM star GROUP BY focal_group_id, counterpart_id
)
SELECT s.*, CAST(r.cp_rank AS INTEGER) AS cp_rank
FROM star s JOIN ranked r USING (focal_group_id, counterpart_id) WHERE r.cp_rank <= 12
"""

COMPANY_BREAKDOWN = WAREHOUSE_CHAIN + """
SELECT focal_group_id, focal_company_id, max(focal_company_name) AS focal_company_name,
       sum(gbp_volume) AS gbp_volume, sum(txn_count) AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue
FROM edge GROUP BY focal_group_id, focal_company_id
"""

MONTHLY_SERIES = WAREHOUSE_CHAIN + """
SELECT 'group' AS level, focal_group_id AS entity_id, month, sum(gbp_volume) AS gbp_volume,
       sum(txn_count) AS txn_count
FROM edge GROUP BY focal_group_id, month
UNION ALL
SELECT 'company', focal_company_id, month, sum(gbp_volume), sum(txn_count) FROM edge GROUP BY focal_company_id, month
"""

PERIOD_ROLLUP = WAREHOUSE_CHAIN + """
SELECT focal_group_id, counterpart_id, direction, year, month, sum(gbp_volume) AS gbp_volume,
       sum(txn_count) AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue
FROM edge
GROUP BY GROUPING SETS ((focal_group_id, counterpart_id, direction, year, month),
                        (focal_group_id, counterpart_id, direction, year),
                        (focal_group_id, counterpart_id, direction))
"""

TOP_FOCAL_GROUP = WAREHOUSE_CHAIN + """
SELECT focal_group_id, sum(gbp_volume) AS gbp_volume FROM edge GROUP BY focal_group_id
ORDER BY gbp_volume DESC, focal_group_id LIMIT 1
"""

WIDEST_FOCAL_GROUP = WAREHOUSE_CHAIN + """
SELECT focal_group_id, count(DISTINCT focal_company_id) AS company_count, sum(gbp_volume) AS gbp_volume
FROM edge GROUP BY focal_group_id ORDER BY company_count DESC, gbp_volume DESC, focal_group_id LIMIT 1
"""

TOP_COMPANY = WAREHOUSE_CHAIN + """
SELECT focal_group_id, focal_company_id, focal_company_name, gbp_volume FROM (
    SELECT focal_group_id, focal_company_id, max(focal_company_name) AS focal_company_name,
           sum(gbp_volume) AS gbp_volume,
           row_number() OVER (PARTITION BY focal_group_id ORDER BY sum(gbp_volume) DESC, focal_company_id) AS rn
    FROM edge GROUP BY focal_group_id, focal_company_id
) WHERE rn = 1
"""

TOP_FLOWS = WAREHOUSE_CHAIN + """
SELECT CAST(row_number() OVER (ORDER BY gbp_volume DESC, focal_group_id, focal_company_id, counterpart_id,
                                        direction, month) AS INTEGER) AS rank,
       focal_group_id, focal_company_id, counterpart_id, direction, month, gbp_volume, txn_count, gbp_fee_revenue
FROM money_flow
ORDER BY rank LIMIT 10
"""

NETWORK_CENSUS = WAREHOUSE_CHAIN + """
SELECT 'entities' AS measure, entity_kind AS kind, coalesce(node_shape, 'none') AS shape, count(*) AS value
FROM entity GROUP BY ALL
UNION ALL
SELECT 'nodes', node_kind, coalesce(node_shape, 'none'), count(*) FROM node GROUP BY ALL
UNION ALL
SELECT 'edges', 'all', 'all', count(*) FROM edge
UNION ALL
SELECT 'group_to_group_edges', 'all', 'all', count(*) FILTER (WHERE counterpart_is_group) FROM edge
UNION ALL
SELECT 'focal_groups', 'all', 'all', count(DISTINCT focal_group_id) FROM edge
"""

KEY_OVERLAP = """
SELECT d.transaction_id, d.deposit_rows, w.withdrawal_rows
FROM (SELECT transaction_id, count(*) AS deposit_rows FROM deposits GROUP BY ALL) d
JOIN (SELECT transaction_id, count(*) AS withdrawal_rows FROM withdrawals GROUP BY ALL) w USING (transaction_id)
"""

UNPRICED_CURRENCIES = """
SELECT currency, count(*) AS fact_rows FROM (
    SELECT tx_currency AS currency FROM deposits UNION ALL SELECT tx_currency FROM withdrawals
    UNION ALL SELECT fee_currency FROM fees
) WHERE currency IS NOT NULL AND currency <> 'GBP'
  AND currency NOT IN (SELECT unnest(series_keys) FROM rate_feeds)
GROUP BY currency
"""

PERIOD_CONTRACT = """
SELECT 'deposit' AS stream, count(*) AS rows, count(*) FILTER (WHERE tx_date IS NULL) AS missing_date,
       count(*) FILTER (WHERE tx_date IS NOT NULL AND (tx_date < DATE '2025-07-01' OR tx_date >= DATE '2026-01-01'))
           AS out_of_period
FROM deposits
UNION ALL
SELECT 'withdrawal', count(*), count(*) FILTER (WHERE tx_date IS NULL),
       count(*) FILTER (WHERE tx_date IS NOT NULL AND (tx_date < DATE '2025-07-01' OR tx_date >= DATE '2026-01-01'))
FROM withdrawals
"""

AMOUNT_SANITY = """
SELECT 'deposits' AS table_name, count(*) AS rows, min(tx_value_ccy) AS min_amount, max(tx_value_ccy) AS max_amount,
       count(*) FILTER (WHERE tx_value_ccy = 0) AS zeros, count(*) FILTER (WHERE tx_value_ccy < 0) AS negatives,
       count(*) FILTER (WHERE tx_value_ccy IS NULL) AS nulls
FROM deposits
UNION ALL
SELECT 'withdrawals', count(*), min(tx_value_ccy), max(tx_value_ccy), count(*) FILTER (WHERE tx_value_ccy = 0),
       count(*) FILTER (WHERE tx_value_ccy < 0), count(*) FILTER (WHERE tx_value_ccy IS NULL)
FROM withdrawals
UNION ALL
SELECT 'fees', count(*), min(fee_amount_ccy), max(fee_amount_ccy), count(*) FILTER (WHERE fee_amount_ccy = 0),
       count(*) FILTER (WHERE fee_amount_ccy < 0), count(*) FILTER (WHERE fee_amount_ccy IS NULL)
FROM fees
"""

_STREAM_AMOUNTS = """
WITH amounts AS (
    SELECT 'deposit' AS stream, tx_currency AS currency, tx_value_ccy AS amount FROM deposits
    UNION ALL SELECT 'withdrawal', tx_currency, tx_value_ccy FROM withdrawals
    UNION ALL SELECT 'fee', fee_currency, fee_amount_ccy FROM fees
)
"""

CURRENCY_AMOUNT_STATS = _STREAM_AMOUNTS + """
SELECT stream, currency, count(*) AS rows, median(amount) AS median_amount, max(amount) AS max_amount
FROM amounts GROUP BY stream, currency
"""

VALUE_DISTRIBUTION = """
SELECT table_name, column_name, value, count(*) AS rows FROM (
    SELECT 'deposits' AS table_name, unnest(['transaction_type', 'tx_currency', 'scheme', 'operator_entity',
                                            'tx_month']) AS column_name,
           unnest([transaction_type, tx_currency, scheme, operator_entity, tx_month]) AS value
    FROM deposits
    UNION ALL
    SELECT 'withdrawals', unnest(['transaction_type', 'tx_currency', 'scheme', 'operator_entity', 'tx_month']),
           unnest([transaction_type, tx_currency, scheme, operator_entity, tx_month])
    FROM withdrawals
    UNION ALL
    SELECT 'fees', unnest(['fee_type', 'fee_currency']), unnest([fee_type, fee_currency]) FROM fees
    UNION ALL
    SELECT 'counterparties', 'cp_vertical', cp_vertical FROM counterparties
) GROUP BY ALL
"""

KEY_PROFILE = WAREHOUSE_CHAIN + """
SELECT 'deposits' AS table_name, 'transaction_id' AS key_column, count(*) AS rows,
       count(DISTINCT transaction_id) AS distinct_keys, count(*) FILTER (WHERE transaction_id IS NULL) AS null_keys,
       count(*) - count(*) FILTER (WHERE transaction_id IS NULL) - count(DISTINCT transaction_id) AS surplus
FROM deposits
UNION ALL SELECT 'withdrawals', 'transaction_id', count(*), count(DISTINCT transaction_id),
       count(*) FILTER (WHERE transaction_id IS NULL),
       count(*) - count(*) FILTER (WHERE transaction_id IS NULL) - count(DISTINCT transaction_id) FROM withdrawals
UNION ALL SELECT 'fees', 'fee_id', count(*), count(DISTINCT fee_id), count(*) FILTER (WHERE fee_id IS NULL),
       count(*) - count(*) FILTER (WHERE fee_id IS NULL) - count(DISTINCT fee_id) FROM fees
UNION ALL SELECT 'counterparties', 'cp_id', count(*), count(DISTINCT cp_id), count(*) FILTER (WHERE cp_id IS NULL),
       count(*) - count(*) FILTER (WHERE cp_id IS NULL) - count(DISTINCT cp_id) FROM counterparties
UNION ALL SELECT 'companies', 'dcId', count(*), count(DISTINCT dcId), count(*) FILTER (WHERE dcId IS NULL),
       count(*) - count(*) FILTER (WHERE dcId IS NULL) - count(DISTINCT dcId) FROM companies
UNION ALL SELECT 'corporate_groups', 'groupId', count(*), count(DISTINCT groupId),
       count(*) FILTER (WHERE groupId IS NULL),
       count(*) - count(*) FILTER (WHERE groupId IS NULL) - count(DISTINCT groupId) FROM corporate_groups
UNION ALL SELECT 'rate_points', 'rateId', count(*), count(DISTINCT rate_id), count(*) FILTER (WHERE rate_id IS NULL),
       count(*) - count(*) FILTER (WHERE rate_id IS NULL) - count(DISTINCT rate_id) FROM pts
"""

COUNTERPARTY_LINKAGE = """
WITH j AS (
    SELECT c.group_id, c.dc_id, g.groupId AS g_known, co.dcId AS d_known
    FROM counterparties c
    LEFT JOIN (SELECT DISTINCT groupId FROM corporate_groups) g ON c.group_id = g.groupId
    LEFT JOIN (SELECT DISTINCT dcId FROM companies) co ON c.dc_id = co.dcId
)
SELECT 'group_only' AS category, count(*) FILTER (WHERE group_id IS NOT NULL AND dc_id IS NULL) AS counterparties FROM j
UNION ALL SELECT 'company_only', count(*) FILTER (WHERE group_id IS NULL AND dc_id IS NOT NULL) FROM j
UNION ALL SELECT 'both', count(*) FILTER (WHERE group_id IS NOT NULL AND dc_id IS NOT NULL) FROM j
UNION ALL SELECT 'neither', count(*) FILTER (WHERE group_id IS NULL AND dc_id IS NULL) FROM j
UNION ALL SELECT 'group_orphan', count(*) FILTER (WHERE group_id IS NOT NULL AND g_known IS NULL) FROM j
UNION ALL SELECT 'company_orphan', count(*) FILTER (WHERE dc_id IS NOT NULL AND d_known IS NULL) FROM j
"""

HIERARCHY_PROFILE = """
SELECT p.group_id, p.companies, g.groupId IS NOT NULL AS group_known
FROM (SELECT relationships.parentGroup.value AS group_id, count(*) AS companies FROM companies GROUP BY ALL) p
LEFT JOIN (SELECT DISTINCT groupId FROM corporate_groups) g ON p.group_id = g.groupId
"""

DECLARED_COUNTS = """
SELECT 'records' AS "check", e.export_id AS source_id, e.recordCount AS declared,
       coalesce(a.actual, 0) AS actual, e.recordCount = coalesce(a.actual, 0) AS matches
FROM json_exports e LEFT JOIN (
    SELECT 'company' AS entity, export_id, count(*) AS actual FROM companies GROUP BY ALL
    UNION ALL SELECT 'group', export_id, count(*) FROM corporate_groups GROUP BY ALL
) a ON a.entity = e.entity AND a.export_id = e.export_id
UNION ALL
SELECT 'points', f.feed_id, f.meta.rowCount, coalesce(p.actual, 0), f.meta.rowCount = coalesce(p.actual, 0)
FROM rate_feeds f LEFT JOIN (SELECT feed_id, count(*) AS actual FROM rate_points GROUP BY ALL) p USING (feed_id)
UNION ALL
SELECT 'currencies', feed_id, meta.currencyCount, coalesce(len(series_keys), 0),
       meta.currencyCount = coalesce(len(series_keys), 0)
FROM rate_feeds
"""

FEE_LINKAGE = WAREHOUSE_CHAIN + """,
linked AS (
    SELECT f.fee_id, f.link_id, f.link_id IN (SELECT transaction_id FROM deposits UNION SELECT transaction_id FROM withdrawals) AS is_linked
    FROM fee f
)
SELECT 'linked' AS measure, 0 AS bucket, count(*) FILTER (WHERE is_linked) AS value FROM linked
UNION ALL SELECT 'unlinked', 0, count(*) FILTER (WHERE NOT is_linked) FROM linked
UNION ALL
SELECT 'fees_per_link', CAST(k AS INTEGER), count(*) FROM (
    SELECT link_id, count(*) AS k FROM linked WHERE is_linked GROUP BY link_id
) GROUP BY k
"""

QUARANTINE_LEDGER = WAREHOUSE_CHAIN + """,
unattached AS (
    SELECT p.* FROM priced p
    WHERE p.stream = 'fee' AND NOT EXISTS (
        SELECT 1 FROM resolved r WHERE r.txn_type = p.txn_type AND r.fact_id = p.link_id)
)
SELECT stream, reason, count(*) AS rows, sum(amount) AS amount_ccy FROM (
    SELECT stream, quarantine_reason AS reason, amount FROM quarantine
    UNION ALL SELECT stream, resolve_reason, amount FROM resolution WHERE resolve_reason IS NOT NULL
    UNION ALL SELECT stream, 'fee_unattached', amount FROM unattached
) GROUP BY stream, reason
"""

FX_COVERAGE_PROFILE = WAREHOUSE_CHAIN + """
SELECT stream, count(*) AS facts, min(instant_ms) AS min_instant_ms, max(instant_ms) AS max_instant_ms,
       count(*) FILTER (WHERE instant_ms IS NULL) AS no_instant,
       count(*) FILTER (WHERE instant_ms < c.cov_from OR instant_ms >= c.cov_till) AS outside_coverage
FROM fact CROSS JOIN coverage c GROUP BY stream
"""

RATE_TIMELINE_AUDIT = WAREHOUSE_CHAIN + """,
ordered AS (
    SELECT *, lead(valid_from_ms) OVER (PARTITION BY feed_id, currency ORDER BY valid_from_ms, ordinal) AS nxt,
           lag(valid_from_ms) OVER (PARTITION BY feed_id, currency ORDER BY ordinal) AS prv
    FROM pts
),
per AS (
    SELECT feed_id, currency, count(*) AS points, min(valid_from_ms) AS first_from_ms,
           max(valid_till_ms) AS last_till_ms, min(rate) AS min_rate, max(rate) AS max_rate,
           count(*) FILTER (WHERE nxt > valid_till_ms) AS gaps, count(*) FILTER (WHERE nxt < valid_till_ms) AS overlaps,
           count(*) FILTER (WHERE prv > valid_from_ms) AS descents
    FROM ordered GROUP BY feed_id, currency
)
SELECT s.feed_id, s.currency, coalesce(p.points, 0) AS points, p.first_from_ms, p.last_till_ms, p.min_rate,
       p.max_rate, p.gaps, p.overlaps, coalesce(p.descents, 0) = 0 AS is_sorted
FROM (SELECT DISTINCT feed_id, unnest(series_keys) AS currency FROM rate_feeds) s
LEFT JOIN per p USING (feed_id, currency)
"""

REFERENTIAL_INTEGRITY = WAREHOUSE_CHAIN + """
SELECT 'company' AS kind, CAST(dc_id AS VARCHAR) AS id, count(*) AS refs FROM txn
WHERE dc_id IS NOT NULL AND dc_id NOT IN (SELECT k FROM company_key WHERE k IS NOT NULL) GROUP BY dc_id
UNION ALL
SELECT 'counterparty', counterparty_id, count(*) FROM txn
WHERE counterparty_id IS NOT NULL AND counterparty_id NOT IN (SELECT cp_id FROM counterparties) GROUP BY ALL
UNION ALL
SELECT 'group', id, count(*) FROM (
    SELECT group_id AS id FROM counterparties UNION ALL SELECT relationships.parentGroup.value FROM companies
) WHERE id IS NOT NULL AND id NOT IN (SELECT groupId FROM corporate_groups) GROUP BY id
UNION ALL
SELECT 'fee_link', f.link_id, count(*) FROM fee f
WHERE NOT EXISTS (SELECT 1 FROM txn t WHERE t.txn_type = f.fee_type AND t.transaction_id = f.link_id)
GROUP BY f.link_id
"""

FEE_MONTH_SHIFT = WAREHOUSE_CHAIN + """
SELECT r.month AS txn_month, CAST(date_trunc('month', make_timestamp(p.instant_ms * 1000)) AS DATE) AS fee_month,
       count(*) AS fees, sum(p.gbp_amount) AS fee_gbp
FROM priced p JOIN resolved r ON p.txn_type = r.txn_type AND p.link_id = r.fact_id
WHERE p.stream = 'fee'
GROUP BY ALL
"""
