"""Runnable data-quality jobs over the nine model tables, with reference SQL.

The reference SQL is assembled from the same model description the checks
use, one statement per table and rule, so the two can be compared rule by
rule in DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretide.model import MODEL_TABLES, PATIENT
from caretide.operators import integrity, keys
from caretide.operators.conform import conform_table
from caretide.sources.tables import read_table, read_tables

MODEL_NAMES = [t.name for t in MODEL_TABLES]
CONFORM_AS_OF = dt.datetime(2027, 1, 1)


def _all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, MODEL_NAMES)


def _quote_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def not_null_sql(tables=MODEL_TABLES) -> str:
    parts = [
        f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, CAST(id AS VARCHAR) AS row_id "
        f"FROM {t.name} WHERE {c} IS NULL"
        for t in tables for c in t.required
    ]
    return "\nUNION ALL\n".join(parts)


def length_sql(tables=MODEL_TABLES, columns=None) -> str:
    parts = [
        f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, CAST(id AS VARCHAR) AS row_id, "
        f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length FROM {t.name} "
        f"WHERE length(rtrim({c}, ' ')) > {n}"
        for t in tables for c, n in t.length_limits.items() if columns is None or c in columns
    ]
    return "\nUNION ALL\n".join(parts)


def value_list_sql(lists_of, tables=MODEL_TABLES) -> str:
    parts = [
        f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, CAST(id AS VARCHAR) AS row_id, "
        f"{c} AS value FROM {t.name} WHERE {c} IS NOT NULL AND {c} NOT IN ({_quote_list(values)})"
        for t in tables for c, values in lists_of(t).items()
    ]
    return "\nUNION ALL\n".join(parts)


def duplicates_sql(table: str, exprs: list[str]) -> str:
    """Rows of ``table`` (alias t) whose key ``exprs`` has no NULL part and occurs twice or more."""
    cols = ", ".join(f"{e} AS k{i}" for i, e in enumerate(exprs))
    not_null = " AND ".join(f"{e} IS NOT NULL" for e in exprs)
    on = " AND ".join(f"d.k{i} = {e}" for i, e in enumerate(exprs))
    return (
        f"SELECT t.* FROM {table} t JOIN (SELECT {cols} FROM {table} t WHERE {not_null} "
        f"GROUP BY ALL HAVING count(*) > 1) d ON {on}"
    )


def unique_sql(tables=MODEL_TABLES) -> str:
    parts = []
    for t in tables:
        for key in t.unique_keys:
            parts.append(
                f"SELECT '{t.name}' AS table_name, '{','.join(key)}' AS key_name, "
                f"CAST(id AS VARCHAR) AS row_id FROM ({duplicates_sql(t.name, [f't.{k}' for k in key])}) x"
            )
    return "\nUNION ALL\n".join(parts)


def foreign_key_sql(tables=MODEL_TABLES) -> str:
    parts = [
        f"SELECT '{t.name}' AS table_name, '{r.column}' AS column_name, CAST(id AS VARCHAR) AS row_id, "
        f"CAST({r.column} AS VARCHAR) AS missing_value FROM {t.name} c "
        f"WHERE {r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE p.id = c.{r.column})"
        for t in tables for r in t.references
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = not_null_sql()
CHECK_LENGTH_SQL = length_sql()
CHECK_DOMAIN_SQL = value_list_sql(lambda t: t.domains)
CLINICAL_VALUE_WARNINGS_SQL = value_list_sql(lambda t: t.documented_values)
CHECK_UNIQUE_SQL = unique_sql()
CHECK_FOREIGN_KEY_SQL = foreign_key_sql()
CHECK_ASSIGNMENT_UNIQUE_SQL = (
    "SELECT id, task_id, person_id, assigned_from FROM ("
    + duplicates_sql(
        "task_assignment", ["t.task_id", "t.person_id", "coalesce(t.assigned_from, DATE '1900-01-01')"]
    )
    + ") x"
)

INTEGRITY_REPORT_SQL = f"""
SELECT table_name, rule, column_name, count(*) AS violations, count(DISTINCT row_id) AS "values"
FROM (
  SELECT table_name, 'not_null' AS rule, column_name, row_id FROM ({CHECK_NOT_NULL_SQL}) a
  UNION ALL
  SELECT table_name, 'length', column_name, row_id FROM ({CHECK_LENGTH_SQL}) b
  UNION ALL
  SELECT table_name, 'domain', column_name, row_id FROM ({CHECK_DOMAIN_SQL}) c
  UNION ALL
  SELECT table_name, 'unique', key_name, row_id FROM ({CHECK_UNIQUE_SQL}) d
  UNION ALL
  SELECT 'task_assignment', 'unique', '{integrity.ASSIGNMENT_START_KEY}', CAST(id AS VARCHAR)
  FROM ({CHECK_ASSIGNMENT_UNIQUE_SQL}) e
  UNION ALL
  SELECT table_name, 'foreign_key', column_name, row_id FROM ({CHECK_FOREIGN_KEY_SQL}) f
) v
GROUP BY table_name, rule, column_name
"""


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns across the nine model tables."""
    return integrity.check_not_null(_all(spark, root))


def check_length(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its declared limit across the nine model tables."""
    return integrity.check_length(_all(spark, root))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the task recurrence and occurrence status lists."""
    return integrity.check_domain(_all(spark, root))


def clinical_value_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Clinical values outside the lists the schema documents."""
    return integrity.clinical_value_warnings(_all(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing a primary or unique key value."""
    return integrity.check_unique(_all(spark, root))


def check_assignment_unique(spark: SparkSession, root: str) -> DataFrame:
    """Assignments repeating task, person and start, a missing start read as 1900-01-01."""
    return integrity.assignment_start_duplicates(read_table(spark, root, "task_assignment"))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """References with no parent row over the ten foreign keys."""
    return integrity.check_foreign_key(_all(spark, root))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table, rule and column over every check."""
    return integrity.integrity_report(_all(spark, root))


DELETE_BLOCKERS_SQL = """
SELECT 'encounter' AS table_name, 'patient_id' AS column_name, CAST(id AS VARCHAR) AS row_id
FROM encounter WHERE patient_id IN (SELECT id FROM patient WHERE active = false)
UNION ALL
SELECT 'observation', 'patient_id', CAST(id AS VARCHAR)
FROM observation WHERE patient_id IN (SELECT id FROM patient WHERE active = false)
UNION ALL
SELECT 'medication_request', 'patient_id', CAST(id AS VARCHAR)
FROM medication_request WHERE patient_id IN (SELECT id FROM patient WHERE active = false)
"""


def delete_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Rows that block deleting the inactive patients: their encounters, observations and requests."""
    tables = _all(spark, root)
    inactive = tables["patient"].where(F.col("active") == F.lit(False)).select("id")
    return integrity.delete_blockers(tables, "patient", inactive)


CONFORM_PATIENT_SQL = """
SELECT id, identifier, name, gender, birth_date, address, telecom, active, created_at FROM patient
"""


def conform_patient(spark: SparkSession, root: str) -> DataFrame:
    """Raw patient rows cast to the declared patient schema, with column comments."""
    raw = spark.read.parquet(f"{root.rstrip('/')}/patient.parquet")
    return conform_table(raw, PATIENT, CONFORM_AS_OF)


ASSIGN_SERIAL_IDS_SQL = """
SELECT row_number() OVER (ORDER BY recorded_at NULLS LAST, id NULLS LAST, type NULLS LAST,
                          value NULLS LAST, unit NULLS LAST, encounter_id NULLS LAST,
                          patient_id NULLS LAST) AS serial,
       id, patient_id, encounter_id, type, value, unit, recorded_at
FROM observation
"""


def assign_serial_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every observation row numbered 1..N in time order, as a serial key would."""
    obs = read_table(spark, root, "observation")
    return keys.assign_serial_ids(obs, keys.observation_serial_order())


def assign_uuids(spark: SparkSession, root: str) -> DataFrame:
    """Every medication request with a fresh random UUID key."""
    return keys.assign_uuids(read_table(spark, root, "medication_request"))
