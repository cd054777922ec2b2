"""DuckDB reference queries for the jobs in :mod:`instep.jobs.schemas` that have exact results."""

from instep.jobs.live_sql import RELOADED_ACCOUNTS

ALTERED_STOCK = """
    SELECT sku_id, depot, on_hand::BIGINT AS on_hand, round(unit_cost, 2)::DECIMAL(12,2) AS unit_cost,
           counted_on::TIMESTAMP AS counted_on, bin_code, synced_at, is_deleted, NULL::INT AS reorder_level
    FROM stock_levels"""

WIDENED_ACCOUNTS = """
    SELECT *, NULL::VARCHAR AS locale, NULL::DECIMAL(38,30) AS credit, NULL::DATE AS closed_on FROM accounts"""

RETYPED_TICKETS = """
    SELECT * REPLACE (severity::VARCHAR AS severity, replies::BIGINT AS replies,
                      round(refund, 1)::DECIMAL(12,1) AS refund, mood::DOUBLE AS mood,
                      due_on::TIMESTAMP AS due_on, opened_at::DATE AS opened_at)
    FROM tickets"""

NARROWED_TICKETS = "SELECT * EXCLUDE (thumb, form_xml, body) FROM tickets"

REKEYED_STOCK = """
    SELECT * EXCLUDE (weight_kg) REPLACE (sku_id::VARCHAR AS sku_id), NULL::BIGINT AS lot_no FROM stock_levels"""

EVOLVED_ACCOUNTS = """
    SELECT * EXCLUDE (note)
           REPLACE (parent_id::VARCHAR AS parent_id, balance::DECIMAL(18,4) AS balance, changed_at::DATE AS changed_at),
           'unassigned' AS region
    FROM accounts"""

ACCOUNTS_WITH_REMARK = "SELECT * RENAME (note AS remark) FROM accounts"

STOCK_WITH_COPIES = (
    "SELECT *, unit_cost AS list_cost, depot AS home_depot FROM stock_levels"
)

ACCOUNTS_WITH_DEFAULTS = f"""
    SELECT *, 250 AS credit_limit, TIMESTAMP '2025-06-30 08:15:00.5' AS review_at FROM ({RELOADED_ACCOUNTS})"""

BACKFILLED_TICKETS = """
    SELECT * REPLACE (true AS urgent, 12.5::DECIMAL(12,3) AS refund,
                      TIMESTAMP '2025-03-01 06:30:00.123456' AS opened_at,
                      unhex('0001FF') AS thumb, NULL::VARCHAR AS body)
    FROM tickets"""

TYPE_CHANGE_COUNTS = r"""
    WITH trials AS (
        SELECT 'on_hand' AS col_name, count(on_hand) AS non_null,
               count(*) FILTER (on_hand NOT BETWEEN -32768 AND 32767) AS failing, 0 AS altered
        FROM stock_levels
        UNION ALL
        SELECT 'unit_cost', count(unit_cost), count(*) FILTER (abs(round(unit_cost, 2)) >= 100),
               count(*) FILTER (abs(round(unit_cost, 2)) < 100 AND round(unit_cost, 2) <> unit_cost)
        FROM stock_levels
        UNION ALL
        SELECT 'bin_code', count(bin_code), count(bin_code) - count(code), count(*) FILTER (code::VARCHAR <> bin_code)
        FROM (SELECT bin_code,
                     CASE WHEN regexp_full_match(bin_code, '[+-]?\d+') THEN TRY_CAST(bin_code AS INT) END AS code
              FROM stock_levels))
    SELECT *, failing = 0 AS allowed FROM trials"""

EMAIL_CONFLICTS = """
    SELECT email, CASE WHEN email IS NULL THEN 'null_key' ELSE 'repeated' END AS reason, count(*) AS holders,
           min(account_id) AS first_account, max(account_id) AS last_account
    FROM accounts GROUP BY email HAVING count(*) > 1 OR email IS NULL"""
