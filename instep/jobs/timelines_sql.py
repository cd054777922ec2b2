"""Brute-force DuckDB SQL reference queries for the jobs in :mod:`instep.jobs.timelines`."""

from instep.jobs.inputs_sql import (
    ACCOUNT_CHANGES,
    format_validity_bounds,
    format_timestamp,
)

_POLICY_VERSION_WINDOW = "(PARTITION BY policy_id ORDER BY valid_from)"


def _valid_at_sql(timestamp_expr: str) -> str:
    return f"valid_from <= {timestamp_expr} AND coalesce(valid_to, 'infinity') >= {timestamp_expr}"


POLICIES_AS_OF = format_validity_bounds(
    f"""SELECT * FROM policy_history WHERE {_valid_at_sql("TIMESTAMP '2024-09-01 12:00:00'")}
        QUALIFY valid_from = max(valid_from) OVER (PARTITION BY policy_id)"""
)

TICKETS_WITH_VERSIONS = f"""
    SELECT ticket_id, t.policy_id, opened_at, cover, premium, {format_timestamp("valid_from")} AS valid_from
    FROM tickets t LEFT JOIN policy_history h ON h.policy_id = t.policy_id AND {_valid_at_sql("opened_at")}
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY h.valid_from DESC) = 1"""

DAILY_TOTALS = f"""
    SELECT midnight::DATE AS as_of_day, cover, count(*) AS policies,
           coalesce(sum(premium), 0)::DECIMAL(38,2) AS total_premium
    FROM (SELECT * FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2025-03-01', INTERVAL 1 DAY) days(midnight)
          JOIN policy_history ON {_valid_at_sql("midnight")}
          QUALIFY valid_from = max(valid_from) OVER (PARTITION BY policy_id, midnight))
    GROUP BY midnight, cover"""

HISTORY_FINDINGS = f"""
    SELECT * FROM (
        SELECT policy_id, {format_timestamp("v.valid_from")} AS valid_from, unnest([
            CASE WHEN valid_to >= next_start THEN 'overlap' END,
            CASE WHEN valid_to + INTERVAL 1 MICROSECOND < next_start THEN 'gap' END,
            CASE WHEN is_active AND next_start IS NOT NULL THEN 'active_not_last' END,
            CASE WHEN valid_to < v.valid_from THEN 'inverted' END,
            CASE WHEN valid_to IS NULL THEN 'null_end' END,
            CASE WHEN is_active IS NULL THEN 'null_flag' END]) AS finding
        FROM (SELECT *, lead(valid_from) OVER {_POLICY_VERSION_WINDOW} AS next_start FROM policy_history) v)
    WHERE finding IS NOT NULL"""

COLUMN_CHANGES = f"""
    WITH cells AS (
        SELECT policy_id, valid_from, unnest(['cover', 'premium', 'members']) AS col_name,
               unnest([cover, premium::VARCHAR, members::VARCHAR]) AS new_value
        FROM policy_history)
    SELECT policy_id, {format_timestamp("valid_from")} AS valid_from, col_name, lag(new_value) OVER w AS old_value, new_value
    FROM cells WINDOW w AS (PARTITION BY policy_id, col_name ORDER BY cells.valid_from)
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value"""

COLLAPSED_HISTORY = format_validity_bounds(f"""WITH marked AS (
            SELECT *, (NOT lag(is_active) OVER w AND lag(valid_to) OVER w + INTERVAL 1 MICROSECOND = valid_from
                       AND lag(cover) OVER w IS NOT DISTINCT FROM cover
                       AND lag(premium) OVER w IS NOT DISTINCT FROM premium
                       AND lag(members) OVER w IS NOT DISTINCT FROM members) IS NOT TRUE AS opens
            FROM policy_history WINDOW w AS {_POLICY_VERSION_WINDOW}),
        runs AS (SELECT *, count(*) FILTER (opens) OVER {_POLICY_VERSION_WINDOW} AS run FROM marked)
        SELECT policy_id, cover, premium, members, synced_at, min(valid_from) OVER w AS valid_from, valid_to, is_active,
               count(*) OVER w AS versions
        FROM runs WINDOW w AS (PARTITION BY policy_id, run)
        QUALIFY runs.valid_from = max(runs.valid_from) OVER w""")

ACCOUNT_STATES = f"""
    {ACCOUNT_CHANGES},
    moments AS (
        SELECT 0 AS state, NULL AS batch_no
        UNION ALL SELECT rank() OVER (ORDER BY batch_no), batch_no
                  FROM (SELECT DISTINCT batch_no FROM account_changes)),
    events AS (
        SELECT 0 AS since, 0 AS turn, 'replace' AS kind,
               true AS sets_tier, true AS sets_balance, true AS sets_verified, *
        FROM accounts
        UNION ALL BY NAME SELECT state AS since, account_good.* FROM account_good JOIN moments USING (batch_no)),
    states AS (
        SELECT state, moments.batch_no, account_id,
               last(tier ORDER BY turn) FILTER (sets_tier) AS tier,
               last(balance ORDER BY turn) FILTER (sets_balance) AS balance,
               last(verified ORDER BY turn) FILTER (sets_verified) AS verified
        FROM moments JOIN events ON since <= state
        GROUP BY state, moments.batch_no, account_id
        HAVING last(kind ORDER BY turn) FILTER (kind <> 'update') = 'replace')"""

ACCOUNT_HISTORY = f"""
    WITH {ACCOUNT_STATES}
    SELECT account_id, min(state)::INT AS first_state, max(state)::INT AS last_state, tier, balance, verified,
           max(state) = (SELECT max(state) FROM moments) AS is_active
    FROM (SELECT *, state - rank() OVER (PARTITION BY account_id, tier, balance, verified ORDER BY state) AS run
          FROM states)
    GROUP BY account_id, tier, balance, verified, run"""
