"""De-identified copies of the clinical tables: keyed pseudonyms and one date shift per patient.

Every replacement is a keyed digest of the value it replaces. Equal keys thus get equal
replacements in every table and on every executor, without a lookup table or a join, and without
the secret nobody can compute them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SHIFT_DAYS = 365

# The table that each key column refers to, and the dates and times that belong to a patient.
KEY_TABLES = {"patient_id": "patient", "practitioner_id": "practitioner", "encounter_id": "encounter"}
PATIENT_TIMES = {
    "patient": ("birth_date", "created_at"),
    "practitioner": (),
    "encounter": ("encounter_date", "created_at"),
    "observation": ("recorded_at",),
    "medication_request": ("created_at",),
}
INVENTED = ("identifier", "name")
REMOVED = ("address", "telecom", "reason")


def keyed_digest(secret: str, purpose: str, value: Column) -> Column:
    """Hex digest of ``value`` that only holders of ``secret`` can compute; NULL for NULL."""
    inner = F.sha2(F.concat(F.lit(f"{secret}\n{purpose}\n"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}\n"), inner), 256)


def new_key(secret: str, table: str, key: Column) -> Column:
    """The UUID text that stands for a key of ``table``."""
    return F.regexp_replace(
        F.substring(keyed_digest(secret, table, key), 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def shift_days(secret: str, patient_id: Column) -> Column:
    """How many days back a patient's dates move: 1 to 365, the same in every table."""
    drawn = F.conv(F.substring(keyed_digest(secret, "shift", patient_id), 1, 12), 16, 10).cast("bigint")
    return (drawn % MAX_SHIFT_DAYS + 1).cast("int")


def _patient(table: str) -> Column:
    if table == "practitioner":
        return F.lit(None).cast("string")
    return F.col("id" if table == "patient" else "patient_id")


def key_of_copy(rows: DataFrame, table: str, secret: str) -> DataFrame:
    """The old and the new key of each distinct row of ``table``, with its patient's new key and shift."""
    return rows.dropDuplicates(["id"]).select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), new_key(secret, table, F.col("id")).alias("new_id"),
        new_key(secret, "patient", _patient(table)).alias("new_patient_id"),
        shift_days(secret, _patient(table)).alias("shift_days"))


def deidentified(rows: DataFrame, table: str, secret: str) -> DataFrame:
    """``rows`` of ``table`` without names, contacts, reasons or real keys; each id once.

    References are replaced like the keys they name, also those to missing rows, so joins match as
    before. All times of a patient move back by the same number of days. Rows without a patient keep theirs.
    """
    back = F.coalesce(shift_days(secret, _patient(table)), F.lit(0))

    def replaced(name: str) -> Column:
        old = F.col(name)
        if name == "id":
            return new_key(secret, table, old)
        if name in KEY_TABLES:
            return new_key(secret, KEY_TABLES[name], old)
        if name in INVENTED:
            return F.concat(F.lit(f"{table} "), F.substring(keyed_digest(secret, f"{table} {name}", F.col("id")), 1, 16))
        if name in REMOVED:
            return F.lit(None).cast("string")
        if name in PATIENT_TIMES[table]:
            return F.date_sub(old, back) if name == "birth_date" else old - F.make_dt_interval(back)
        return old

    return rows.dropDuplicates(["id"]).select(*[replaced(c).alias(c) for c in rows.columns])
