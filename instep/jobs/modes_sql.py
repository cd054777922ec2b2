"""DuckDB reference queries for the jobs in :mod:`instep.jobs.modes`."""

from instep.jobs.inputs_sql import format_timestamp

_OPEN_END = "'9999-12-31 23:59:59.999999'"
_LONG_AGO = "'1000-01-01 00:00:00.000000'"
_ACTIVE_VERSION_COLUMNS = f"'2025-03-01 00:00:00.000000' AS valid_from, {_OPEN_END} AS valid_to, true AS is_active"
_LIVE_POLICY_COLUMNS = "policy_id, cover, premium, members, synced_at"
_LATEST_VERSION_FILTER = (
    "QUALIFY valid_from = max(valid_from) OVER (PARTITION BY policy_id)"
)

SOFT_DELETE_ACCOUNTS = "SELECT *, false AS is_deleted FROM accounts"
PURGED_STOCK = (
    "SELECT * EXCLUDE (is_deleted) FROM stock_levels WHERE is_deleted IS NOT TRUE"
)
ACCOUNT_VERSIONS = f"SELECT *, {_ACTIVE_VERSION_COLUMNS} FROM accounts"

STOCK_VERSIONS = f"""
    SELECT * EXCLUDE (is_deleted),
           CASE WHEN is_deleted THEN {_LONG_AGO} ELSE {format_timestamp("max(synced_at) OVER ()")} END AS valid_from,
           CASE WHEN is_deleted THEN {_LONG_AGO} ELSE {_OPEN_END} END AS valid_to,
           is_deleted IS NOT TRUE AS is_active
    FROM stock_levels"""

STOCK_HISTORY_COPIES = f"""
    SELECT 'plain' AS copy_name, *, {_ACTIVE_VERSION_COLUMNS} FROM stock_levels
    UNION ALL BY NAME SELECT 'flagged' AS copy_name, * FROM ({STOCK_VERSIONS})"""

SOFT_DELETE_POLICIES = f"SELECT {_LIVE_POLICY_COLUMNS}, is_active IS NOT TRUE AS is_deleted FROM policy_history {_LATEST_VERSION_FILTER}"
CURRENT_POLICIES = f"SELECT {_LIVE_POLICY_COLUMNS} FROM policy_history WHERE is_active {_LATEST_VERSION_FILTER}"
LAST_KNOWN_POLICIES = (
    f"SELECT {_LIVE_POLICY_COLUMNS} FROM policy_history {_LATEST_VERSION_FILTER}"
)
