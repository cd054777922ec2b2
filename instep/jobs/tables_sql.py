"""DuckDB SQL reference queries for the jobs in :mod:`instep.jobs.tables`."""

from instep.jobs.inputs_sql import format_validity_bounds

CREATED_TABLES = """
    SELECT 'lake.crm__accounts' AS dest_table, 'account_id' AS key_columns, 9 AS n_columns, count(*) AS stored_rows
    FROM accounts
    UNION ALL SELECT 'lake.crm__stock_levels', 'sku_id,depot', 9, count(*) FROM stock_levels
    UNION ALL SELECT 'lake.crm__policy_history', 'policy_id,valid_from', 8, count(*) FROM policy_history
    UNION ALL SELECT 'lake.crm__tickets', 'ticket_id', 15, count(*) FROM tickets"""

TICKETS_BACKUP = "SELECT * FROM tickets"
POLICY_ARCHIVE = format_validity_bounds("SELECT * FROM policy_history")

TABLES_AFTER_DROPS = """
    SELECT 'accounts' AS dest_table, true AS present, count(*) AS stored_rows FROM accounts
    UNION ALL SELECT 'tickets', true, count(*) FROM tickets
    UNION ALL VALUES ('stock_levels', false, NULL), ('ghost', false, NULL)"""

DESCRIBED_COLUMNS = """
    SELECT table_id, col_name, col_no,
           CASE WHEN db_type IN ('BOOLEAN', 'TINYINT') THEN 'BOOLEAN'
                WHEN db_type = 'SMALLINT' THEN 'SHORT'
                WHEN db_type IN ('MEDIUMINT', 'INT') THEN 'INT'
                WHEN db_type = 'BIGINT' THEN 'LONG'
                WHEN db_type IN ('FLOAT', 'DOUBLE', 'DECIMAL', 'JSON') THEN db_type
                WHEN db_type IN ('DATE', 'YEAR') THEN 'NAIVE_DATE'
                WHEN db_type IN ('DATETIME', 'TIME', 'TIMESTAMP') THEN 'NAIVE_DATETIME'
                WHEN regexp_full_match(db_type, 'BIT|(VAR)?BINARY|(TINY|MEDIUM|LONG)?BLOB') THEN 'BINARY'
                WHEN regexp_full_match(db_type, '(VAR)?CHAR|(TINY|MEDIUM|LONG)?TEXT|GEOGRAPHY(POINT)?') THEN 'STRING'
                ELSE 'UNSPECIFIED' END AS logical_type,
           is_key,
           CASE WHEN db_type = 'DECIMAL' THEN num_precision END AS num_precision,
           CASE WHEN db_type = 'DECIMAL' THEN num_scale END AS num_scale,
           CASE WHEN db_type IN ('GEOGRAPHY', 'GEOGRAPHYPOINT') THEN 2147483647
                WHEN logical_type = 'STRING' THEN byte_length END AS byte_length
    FROM stored_columns"""


def _plan_columns_sql(relation: str) -> str:
    return f"""
        SELECT table_id, col_name, col_no, is_key,
               CASE WHEN logical_type IN ('INT', 'FLOAT', 'DOUBLE', 'JSON') THEN logical_type
                    WHEN logical_type = 'BOOLEAN' THEN 'BOOL'
                    WHEN logical_type = 'SHORT' THEN 'SMALLINT'
                    WHEN logical_type = 'LONG' THEN 'BIGINT'
                    WHEN logical_type = 'NAIVE_DATE' THEN 'DATE'
                    WHEN logical_type IN ('NAIVE_DATETIME', 'UTC_DATETIME') THEN 'DATETIME(6)'
                    WHEN logical_type = 'BINARY' THEN 'BLOB'
                    WHEN logical_type = 'DECIMAL' THEN printf('DECIMAL(%d,%d)', p, s)
                    WHEN coalesce(byte_length, 0) = 0 OR byte_length > 16777215 THEN 'LONGTEXT'
                    WHEN byte_length > 65535 THEN 'MEDIUMTEXT'
                    WHEN byte_length > 255 THEN 'TEXT'
                    ELSE 'TINYTEXT' END AS stored_type,
               CASE WHEN logical_type IN ('BOOLEAN', 'BINARY') THEN lower(logical_type)
                    WHEN logical_type IN ('SHORT', 'INT', 'LONG', 'FLOAT', 'DOUBLE', 'NAIVE_DATE')
                    THEN lower(stored_type)
                    WHEN logical_type = 'DECIMAL' AND p BETWEEN 1 AND 38 AND s BETWEEN 0 AND p THEN lower(stored_type)
                    WHEN stored_type = 'DATETIME(6)' THEN 'timestamp_ntz'
                    ELSE 'string' END AS spark_type
        FROM (SELECT *, coalesce(num_precision, 10) AS p, least(coalesce(num_scale, 0), 30) AS s FROM {relation})"""


PLANNED_COLUMNS = _plan_columns_sql("requested_columns")

SCHEMA_DECISIONS = f"""
    WITH have AS ({_plan_columns_sql(f"({DESCRIBED_COLUMNS})")}), want AS ({PLANNED_COLUMNS}),
    compared AS (
        SELECT table_id, count(have.col_no) AS existing,
               count(*) FILTER (have.col_no IS NULL) AS added,
               count(*) FILTER (have.stored_type <> want.stored_type) AS retyped,
               count(*) FILTER (want.col_no IS NULL) AS unlisted,
               list([col_name, have.stored_type] ORDER BY col_name) FILTER (have.is_key) AS old_key,
               list([col_name, want.stored_type] ORDER BY col_name) FILTER (want.is_key) AS new_key
        FROM have FULL JOIN want USING (table_id, col_name)
        GROUP BY table_id HAVING count(want.col_no) > 0)
    SELECT table_id, dropping,
           CASE WHEN existing = 0 THEN 'create' WHEN old_key IS DISTINCT FROM new_key THEN 'rebuild'
                WHEN added + retyped > 0 OR (dropping AND unlisted > 0) THEN 'alter' ELSE 'none' END AS decision,
           added, retyped, unlisted
    FROM (SELECT *, unnest([false, true]) AS dropping FROM compared)"""

ROUTED_NAMES = """
    SELECT *, count(*) OVER (PARTITION BY setup, dest_database, dest_table) > 1 AS collides
    FROM (SELECT 'fixed' AS setup, src_schema, src_table, 'lake' AS dest_database,
                 src_schema || '__' || src_table AS dest_table
          FROM requested_columns
          UNION
          SELECT 'mapped', src_schema, src_table,
                 CASE WHEN src_schema IN ('shop', 'shop_eu') THEN 'retail' WHEN src_schema = 'billing' THEN 'finance'
                      ELSE src_schema END,
                 src_table
          FROM requested_columns)"""
