"""Expected results of the feed jobs in :mod:`instep.jobs.ingest`, in DuckDB SQL."""

from instep.jobs.inputs import ACCOUNTS
from instep.jobs.inputs_sql import (
    ACCOUNT_CHANGES,
    ACCOUNT_COLUMNS,
    POLICY_CHANGES,
    STOCK_CHANGES,
)

_UNMODIFIED_EXPRS = ", ".join(
    f"CASE WHEN NOT sets_{name} THEN '{name}' END" for name in ACCOUNTS.values
)
_NEVER_MODIFIED_EXPRS = ", ".join(
    f"CASE WHEN NOT bool_or(sets_{name}) THEN '{name}' END" for name in ACCOUNTS.values
)
_LAST_VALUE_EXPRS = ", ".join(
    f"last({name} ORDER BY turn) FILTER (sets_{name} AND outcome <> 'delete') AS {name}"
    for name in ACCOUNTS.values
)

DECODED_CHANGES = f"""
    WITH {ACCOUNT_CHANGES}
    SELECT seq, batch_no, kind, {ACCOUNT_COLUMNS}, concat_ws(',', {_UNMODIFIED_EXPRS}) AS unmodified FROM account_good"""

BAD_CHANGES = f"""
    WITH {ACCOUNT_CHANGES}, {STOCK_CHANGES}, {POLICY_CHANGES}
    SELECT * FROM (
        SELECT 'account_changes' AS feed, seq, batch_no, kind, bad_columns FROM account_decoded
        UNION ALL SELECT 'stock_changes', seq, batch_no, kind, bad_columns FROM stock_decoded
        UNION ALL SELECT 'policy_changes', seq, batch_no, kind, bad_columns FROM policy_decoded)
    WHERE bad_columns <> ''"""

NET_CHANGES = f"""
    WITH {ACCOUNT_CHANGES},
    judged AS (
        SELECT *, coalesce(arg_max(kind, turn) FILTER (kind <> 'update') OVER account, 'update') AS outcome
        FROM account_good WINDOW account AS (PARTITION BY account_id))
    SELECT account_id, outcome AS kind, {_LAST_VALUE_EXPRS}, concat_ws(',', {_NEVER_MODIFIED_EXPRS}) AS unmodified
    FROM judged GROUP BY account_id, outcome"""
