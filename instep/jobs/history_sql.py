"""Expected results of the single-batch jobs in :mod:`instep.jobs.history`, in DuckDB SQL."""

from instep.jobs.inputs_sql import (
    POLICY_CHANGES,
    POLICY_COLUMNS,
    format_validity_bounds,
    format_timestamp,
)
from instep.jobs.live_sql import LOADED_EXTRACT

_ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


def _close_version_sql(condition: str, end_time: str) -> str:
    return f"""CASE WHEN {condition} THEN {end_time} ELSE valid_to END AS valid_to,
               CASE WHEN {condition} THEN false ELSE is_active END AS is_active"""


def _rewind_sql(table: str) -> str:
    return f"""
        SELECT t.* REPLACE ({_close_version_sql("is_active AND cut IS NOT NULL", f"first_cut - {_ONE_MICROSECOND}")})
        FROM {table} t
        LEFT JOIN (SELECT policy_id, min(valid_from) AS cut, arg_min(valid_from, seq) AS first_cut
                   FROM policy_good WHERE kind = 'earliest_start' GROUP BY policy_id) USING (policy_id)
        WHERE (valid_from >= cut) IS NOT TRUE"""


def _update_sql(table: str) -> str:
    inherited_columns = [
        "cover",
        "premium",
        "members",
        "synced_at",
        "valid_to",
        "is_active",
    ]
    base_exprs = ", ".join(f"[{name}] AS {name}" for name in inherited_columns)
    update_exprs = ", ".join(
        f"CASE WHEN sets_{name} THEN [{name}] END" for name in inherited_columns
    )
    forward_fill_exprs = ", ".join(
        f"(last_value({name} IGNORE NULLS) OVER by_start)[1] AS {name}"
        for name in inherited_columns
    )
    return f"""
        WITH ready AS (
            SELECT policy_id, max(valid_from) AS newest FROM {table} GROUP BY policy_id
            HAVING count(*) FILTER (is_active) = 1),
        later AS (
            SELECT * FROM policy_good JOIN ready USING (policy_id) WHERE kind = 'update' AND valid_from > newest
            QUALIFY seq = min(seq) OVER (PARTITION BY policy_id, valid_from)),
        links AS (
            SELECT policy_id, valid_from, {base_exprs} FROM {table} JOIN ready USING (policy_id) WHERE is_active
            UNION ALL
            SELECT policy_id, valid_from, {update_exprs} FROM later
            QUALIFY (valid_from > min(valid_from) FILTER (sets_is_active AND is_active IS NOT TRUE)
                                  OVER (PARTITION BY policy_id)) IS NOT TRUE),
        chains AS (
            SELECT policy_id, valid_from, {forward_fill_exprs}, lead(valid_from) OVER by_start AS next_start
            FROM links WINDOW by_start AS (PARTITION BY policy_id ORDER BY valid_from))
        SELECT policy_id, cover, premium, members, synced_at, valid_from,
               {_close_version_sql("next_start IS NOT NULL", f"next_start - {_ONE_MICROSECOND}")}
        FROM chains
        UNION ALL
        SELECT * FROM {table} WHERE is_active IS NOT TRUE OR policy_id NOT IN (SELECT policy_id FROM ready)"""


def _upsert_sql(table: str) -> str:
    return f"""
        SELECT {POLICY_COLUMNS}
        FROM (SELECT * FROM {table}
              UNION ALL BY NAME SELECT seq, {POLICY_COLUMNS} FROM policy_good WHERE kind = 'replace')
        QUALIFY row_number() OVER (PARTITION BY policy_id, valid_from ORDER BY seq DESC NULLS LAST) = 1"""


def _delete_sql(table: str) -> str:
    return f"""
        SELECT t.* REPLACE ({_close_version_sql("is_active AND ends IS NOT NULL", "ends")})
        FROM {table} t
        LEFT JOIN (SELECT policy_id, arg_min(valid_to, seq) AS ends
                   FROM policy_good WHERE kind = 'delete' GROUP BY policy_id) USING (policy_id)"""


def _set_from_latest_start_sql(
    table: str, column: str, value: str, condition: str
) -> str:
    return f"""
        WITH marked AS (
            SELECT *, max(valid_from) OVER () AS moment, ({condition}) IS TRUE AS affected,
                   max(valid_from) FILTER ({condition}) OVER (PARTITION BY policy_id) AS last_affected,
                   max(valid_from) OVER (PARTITION BY policy_id) AS newest
            FROM {table})
        SELECT * EXCLUDE (moment, affected, last_affected, newest) FROM (
            SELECT * REPLACE (
                {_close_version_sql("affected AND valid_from < moment", f"moment - {_ONE_MICROSECOND}")},
                CASE WHEN valid_from = moment AND last_affected IS NOT NULL THEN {value} ELSE {column} END AS {column})
            FROM marked
            UNION ALL
            SELECT * REPLACE (moment AS valid_from, {value} AS {column})
            FROM marked WHERE marked.valid_from = last_affected AND newest < moment)"""


REWOUND_HISTORY = format_validity_bounds(
    f"WITH {POLICY_CHANGES} {_rewind_sql('policy_history')}"
)
UPDATED_HISTORY = format_validity_bounds(
    f"WITH {POLICY_CHANGES} SELECT * FROM ({_update_sql('policy_history')})"
)
UPSERTED_HISTORY = format_validity_bounds(
    f"WITH {POLICY_CHANGES} {_upsert_sql('policy_history')}"
)
HISTORY_AFTER_DELETES = format_validity_bounds(
    f"WITH {POLICY_CHANGES} {_delete_sql('policy_history')}"
)
HISTORY_AFTER_ONE_BATCH = format_validity_bounds(f"""WITH {POLICY_CHANGES},
        rewound AS ({_rewind_sql("policy_history")}), updated AS ({_update_sql("rewound")}),
        replaced AS ({_upsert_sql("updated")})
        {_delete_sql("replaced")}""")

HISTORY_WITH_EXCESS = format_validity_bounds(
    _set_from_latest_start_sql(
        "(SELECT *, NULL::INT AS excess FROM policy_history)",
        "excess",
        "150",
        "is_active",
    )
)
HISTORY_WITH_MEMBERS_RETIRED = format_validity_bounds(
    _set_from_latest_start_sql(
        "policy_history", "members", "NULL::INT", "is_active AND members IS NOT NULL"
    )
)

CUTOFF_CHECK_RESULTS = f"""
    SELECT {format_timestamp("moment")} AS op_time, (SELECT count(*) FROM policy_history) AS versions,
           (SELECT {format_timestamp("max(valid_from)")} FROM policy_history) AS max_start,
           NOT EXISTS (SELECT 1 FROM policy_history WHERE valid_from > moment) AS allowed
    FROM unnest(['2024-09-01', '2025-02-28 23:59:58.999999',
                 '2025-02-28 23:59:59', '2025-03-01']::TIMESTAMP[]) t(moment)"""

RESYNCED_ACCOUNT_VERSIONS = f"""
    WITH source AS ({LOADED_EXTRACT}),
    confirmed AS (SELECT * EXCLUDE (synced_at) FROM accounts INTERSECT SELECT * EXCLUDE (synced_at) FROM source),
    unread AS (SELECT account_id FROM account_extract EXCEPT SELECT account_id FROM source),
    unchanged AS (SELECT account_id FROM confirmed UNION SELECT account_id FROM unread)
    SELECT *, '2025-02-01 00:00:00.000000' AS valid_from, '9999-12-31 23:59:59.999999' AS valid_to, true AS is_active
    FROM accounts SEMI JOIN unchanged USING (account_id)
    UNION ALL SELECT *, '2025-02-01 00:00:00.000000', '2025-02-28 23:59:59.999999', false
    FROM accounts ANTI JOIN unchanged USING (account_id)
    UNION ALL SELECT *, '2025-03-01 00:00:00.000000', '9999-12-31 23:59:59.999999', true
    FROM source ANTI JOIN unchanged USING (account_id)"""
