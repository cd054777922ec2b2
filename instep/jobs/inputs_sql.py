"""DuckDB CTEs that decode the change feeds for the other ``*_sql`` modules.

A decoded feed is deduplicated and has typed columns, a ``sets_<column>`` flag per value column, and ``bad_columns``.
"""

from instep.jobs.inputs import ACCOUNTS, POLICY_HISTORY, STOCK_LEVELS
from instep.schema import TableSpec

_DATE_PATTERN = r"[1-9]\d\d\d-\d\d-\d\d"
_TYPE_PATTERNS = {
    "smallint": r"[+-]?\d+",
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "decimal": r"[+-]?\d+(\.\d+)?",
    "double": r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z?",
}


def _parse_cell_sql(raw_expr: str, spark_type: str) -> str:
    if spark_type == "string":
        return raw_expr
    if spark_type == "boolean":
        int_expr = _parse_cell_sql(raw_expr, "smallint")
        return f"CASE lower({raw_expr}) WHEN 'true' THEN true WHEN 'false' THEN false ELSE {int_expr} <> 0 END"
    cast_expr = f"TRY_CAST({raw_expr} AS {spark_type})"
    if spark_type == "timestamp_ntz":
        cast_expr = f"TRY_CAST(left(rtrim({raw_expr}, 'Z'), 26) AS TIMESTAMP)"
    if spark_type == "double":
        cast_expr = f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"
    return f"CASE WHEN regexp_full_match({raw_expr}, '{_TYPE_PATTERNS[spark_type.partition('(')[0]]}') THEN {cast_expr} END"


def _decode_changes_sql(source: str, spec: TableSpec) -> str:
    select_exprs = [*spec.business_key]
    error_exprs = [
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in spec.business_key
    ]
    required_when = {"valid_from": "kind <> 'delete'", "valid_to": "kind = 'delete'"}
    for name in spec.values:
        is_required = required_when.get(name, "false")
        is_set = f"(kind <> 'update' OR coalesce(raw.{name} <> '~same~', false))"
        has_value = f"((kind IN ('replace', 'update') OR {is_required}) AND {is_set} AND raw.{name} <> '~null~')"
        value_expr = f"CASE WHEN {has_value} THEN {_parse_cell_sql(f'raw.{name}', spec[name].type.spark)} END"
        select_exprs += [f"{value_expr} AS {name}", f"{is_set} AS sets_{name}"]
        error_exprs.append(
            f"CASE WHEN ({has_value} OR {is_required}) AND {value_expr} IS NULL THEN '{name}' END"
        )
    change_types = "'replace', 'update', 'delete'" + (
        ", 'earliest_start'" if spec.history else ""
    )
    return f"""(
        SELECT seq, batch_no, kind, {", ".join(select_exprs)},
               CASE WHEN kind IN ({change_types}) THEN concat_ws(',', {", ".join(error_exprs)}) ELSE 'kind' END AS bad_columns
        FROM (SELECT DISTINCT * FROM {source}) raw)"""


def _build_change_ctes(prefix: str, source: str, spec: TableSpec) -> str:
    return f"""
        {prefix}_decoded AS {_decode_changes_sql(source, spec)},
        {prefix}_good AS (
            SELECT *, row_number() OVER (
                ORDER BY batch_no, list_position(['replace', 'update', 'delete'], kind), seq) AS turn
            FROM {prefix}_decoded WHERE bad_columns = '')"""


def format_timestamp(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S.%f')"


def format_validity_bounds(query: str) -> str:
    formatted_bounds = ", ".join(
        f"{format_timestamp(bound)} AS {bound}" for bound in ("valid_from", "valid_to")
    )
    return f"SELECT * REPLACE ({formatted_bounds}) FROM ({query})"


ACCOUNT_CHANGES = _build_change_ctes("account", "account_changes", ACCOUNTS)
STOCK_CHANGES = _build_change_ctes("stock", "stock_changes", STOCK_LEVELS)
POLICY_CHANGES = _build_change_ctes("policy", "policy_changes", POLICY_HISTORY)
EXTRACT = _build_change_ctes(
    "extract",
    "(SELECT *, 0 AS batch_no, 'replace' AS kind FROM account_extract)",
    ACCOUNTS,
)

ACCOUNT_COLUMNS = ", ".join(ACCOUNTS.names)
POLICY_COLUMNS = ", ".join(POLICY_HISTORY.names)
