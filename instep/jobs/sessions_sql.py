"""DuckDB reference queries for the single-table jobs in :mod:`instep.jobs.sessions`."""

from instep.jobs.inputs import ACCOUNTS
from instep.jobs.inputs_sql import ACCOUNT_CHANGES
from instep.jobs.live_sql import LOADED_EXTRACT, apply_changes_sql

ACCOUNTS_AFTER_SESSION = f"""
    WITH {ACCOUNT_CHANGES}, loaded AS ({LOADED_EXTRACT})
    SELECT * FROM ({apply_changes_sql("loaded", "account_good", ACCOUNTS)})
    WHERE (changed_at < TIMESTAMP '2024-06-01') IS NOT TRUE"""

MIGRATED_STOCK = """
    SELECT sku_id, depot, 0 AS on_hand, unit_cost, weight_kg, counted_on, bin_code AS shelf, synced_at,
           stock_levels.on_hand AS on_hand_before, 'piece' AS unit
    FROM stock_levels WHERE is_deleted IS NOT TRUE"""
