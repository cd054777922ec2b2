"""DuckDB reference queries for the jobs in :mod:`instep.jobs.live`."""

from instep.jobs.inputs import ACCOUNTS, STOCK_LEVELS
from instep.jobs.inputs_sql import (
    ACCOUNT_CHANGES,
    ACCOUNT_COLUMNS,
    EXTRACT,
    STOCK_CHANGES,
)
from instep.schema import TableSpec


def apply_changes_sql(target_table: str, changes_table: str, spec: TableSpec) -> str:
    """Build SQL that applies changes in ``turn`` order, merging each key's latest full row with later updates."""
    key_cols = ", ".join(spec.key)
    all_cols = ", ".join(spec.names)
    value_exprs = (
        f"""CASE WHEN bool_or(u.sets_{name}) THEN last(u.{name} ORDER BY u.turn) FILTER (u.sets_{name})
                 ELSE any_value(base.{name}) END AS {name}"""
        for name in spec.values
    )
    base_key_cols = ", ".join(f"base.{name}" for name in spec.key)
    return f"""
        SELECT {base_key_cols}, {", ".join(value_exprs)}
        FROM (
            SELECT * FROM (SELECT 0 AS turn, 'replace' AS kind, {all_cols} FROM {target_table}
                           UNION ALL SELECT turn, kind, {all_cols} FROM {changes_table} WHERE kind <> 'update')
            QUALIFY turn = max(turn) OVER (PARTITION BY {key_cols})
        ) base
        LEFT JOIN {changes_table} u
            ON {" AND ".join(f"u.{name} = base.{name}" for name in spec.key)} AND u.turn > base.turn
        WHERE base.kind = 'replace'
        GROUP BY {base_key_cols}"""


def _apply_account_changes_sql(changes_query: str) -> str:
    return f"WITH {ACCOUNT_CHANGES}, chosen AS ({changes_query}) {apply_changes_sql('accounts', 'chosen', ACCOUNTS)}"


UPSERTED_ACCOUNTS = _apply_account_changes_sql(
    "SELECT * REPLACE (rank() OVER (ORDER BY seq) AS turn) FROM account_good WHERE kind = 'replace'"
)
UPDATED_ACCOUNTS = _apply_account_changes_sql(
    "SELECT * REPLACE (rank() OVER (ORDER BY seq) AS turn) FROM account_good WHERE kind = 'update'"
)
ACCOUNTS_AFTER_ONE_BATCH = _apply_account_changes_sql(
    "SELECT * REPLACE (rank() OVER (ORDER BY kind = 'delete', kind = 'update', seq) AS turn) FROM account_good"
)
SYNCED_ACCOUNTS = _apply_account_changes_sql("SELECT * FROM account_good")
ACCOUNTS_BEFORE_BAD_BATCH = _apply_account_changes_sql(
    """SELECT * FROM account_good g
       WHERE NOT EXISTS (SELECT 1 FROM account_decoded d WHERE d.bad_columns <> '' AND d.batch_no <= g.batch_no)"""
)
STOCK_AFTER_DELETES = """
    SELECT * FROM stock_levels ANTI JOIN (SELECT * FROM stock_changes WHERE kind = 'delete') USING (sku_id, depot)"""
SYNCED_STOCK = f"WITH {STOCK_CHANGES} {apply_changes_sql('stock_levels', 'stock_good', STOCK_LEVELS)}"

STOCK_VALUE_BY_DEPOT = f"""
    SELECT depot,
           count(*) FILTER (is_deleted IS NOT TRUE) AS live_rows,
           count(*) FILTER (is_deleted) AS flagged_rows,
           coalesce(sum(on_hand) FILTER (is_deleted IS NOT TRUE), 0)::BIGINT AS units,
           coalesce(sum(on_hand * unit_cost::DECIMAL(24,4)) FILTER (is_deleted IS NOT TRUE), 0)
               ::DECIMAL(38,4) AS stock_value
    FROM ({SYNCED_STOCK}) GROUP BY depot"""

LOADED_EXTRACT = f"""
    WITH {EXTRACT} SELECT {ACCOUNT_COLUMNS} FROM extract_good QUALIFY seq = max(seq) OVER (PARTITION BY account_id)"""
APPENDED_EXTRACT = f"WITH {EXTRACT} SELECT * FROM accounts UNION ALL SELECT {ACCOUNT_COLUMNS} FROM extract_good"
RELOADED_ACCOUNTS = (
    f"WITH {EXTRACT} {apply_changes_sql('accounts', 'extract_good', ACCOUNTS)}"
)
RESYNCED_ACCOUNTS = f"SELECT * FROM ({RELOADED_ACCOUNTS}) WHERE (synced_at < TIMESTAMP '2025-03-01') IS NOT TRUE"
RESYNCED_SOFT_DELETE_ACCOUNTS = f"""
    SELECT *, (synced_at < TIMESTAMP '2025-03-01') IS TRUE AS is_deleted FROM ({RELOADED_ACCOUNTS})"""

_STALE_PREDICATE = "synced_at < TIMESTAMP '2024-09-01 12:00:00.25'"
TRUNCATED_ACCOUNTS = f"SELECT * FROM accounts WHERE ({_STALE_PREDICATE}) IS NOT TRUE"
SOFT_TRUNCATED_STOCK = f"""
    SELECT * REPLACE (CASE WHEN {_STALE_PREDICATE} THEN true ELSE is_deleted END AS is_deleted) FROM stock_levels"""
