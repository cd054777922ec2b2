"""DuckDB reference queries for the jobs in :mod:`instep.jobs.insights` that have exact results."""

from instep.jobs.inputs_sql import ACCOUNT_CHANGES
from instep.jobs.live_sql import LOADED_EXTRACT

_COLUMN_DIFF_EXPRS = ", ".join(
    f"CASE WHEN stored.{name} IS DISTINCT FROM source.{name} THEN '{name}' END"
    for name in [
        "parent_id",
        "email",
        "tier",
        "balance",
        "verified",
        "note",
        "changed_at",
    ]
)

DRIFTED_ACCOUNTS = f"""
    SELECT account_id,
           CASE WHEN stored.account_id IS NULL THEN 'only_source' WHEN source.account_id IS NULL THEN 'only_stored'
                ELSE 'changed' END AS drift,
           CASE WHEN drift = 'changed' THEN concat_ws(',', {_COLUMN_DIFF_EXPRS}) END AS changed_columns
    FROM accounts AS stored FULL JOIN ({LOADED_EXTRACT}) AS source USING (account_id)
    WHERE changed_columns IS DISTINCT FROM ''"""

BATCH_EFFECTS = f"""
    WITH {ACCOUNT_CHANGES},
    turns AS (
        SELECT seq, coalesce(
            lag(nullif(kind, 'update') IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY turn) = 'replace',
            account_id IN (SELECT account_id FROM accounts)) AS hit
        FROM account_good)
    SELECT *, ((SELECT count(*) FROM accounts) + sum(inserted - deleted) OVER (ORDER BY batch_no))::BIGINT AS rows_after
    FROM (SELECT batch_no,
                 count(*) FILTER (kind = 'replace' AND NOT hit) AS inserted,
                 count(*) FILTER (kind = 'replace' AND hit) AS overwritten,
                 count(*) FILTER (kind = 'update' AND hit) AS updated,
                 count(*) FILTER (kind = 'update' AND NOT hit) AS missed_updates,
                 count(*) FILTER (kind = 'delete' AND hit) AS deleted,
                 count(*) FILTER (kind = 'delete' AND NOT hit) AS missed_deletes,
                 count(*) FILTER (bad_columns <> '') AS bad_rows
          FROM account_decoded LEFT JOIN turns USING (seq) GROUP BY batch_no)"""

OUT_OF_ORDER_CHANGES = f"""
    WITH {ACCOUNT_CHANGES}
    SELECT seq, batch_no, account_id, changed_at,
           max(changed_at) OVER (PARTITION BY account_id ORDER BY turn) AS newest_before
    FROM (SELECT * FROM account_good UNION ALL BY NAME SELECT 0 AS turn, account_id, changed_at FROM accounts)
    QUALIFY changed_at < newest_before"""

CASCADED_DELETES = """
    WITH RECURSIVE hit AS (
        SELECT account_id FROM accounts
        WHERE account_id IN (SELECT account_id FROM account_changes WHERE kind = 'delete')),
    taken AS (
        SELECT account_id, account_id AS deleted_via, 0 AS hops FROM hit
        UNION ALL
        SELECT child.account_id, deleted_via, hops + 1 FROM taken JOIN accounts child
            ON child.parent_id = taken.account_id
        WHERE child.account_id NOT IN (SELECT account_id FROM hit))
    SELECT * FROM taken"""

HOT_KEYS = """
    SELECT feed, key_id, count(*) AS est_rows, (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_rows
    FROM (SELECT 'account_changes' AS feed, account_id AS key_id FROM account_changes
          UNION ALL SELECT 'stock_changes', sku_id FROM stock_changes
          UNION ALL SELECT 'policy_changes', policy_id FROM policy_changes)
    WHERE key_id IS NOT NULL GROUP BY feed, key_id QUALIFY est_rows * 200 >= feed_rows"""
