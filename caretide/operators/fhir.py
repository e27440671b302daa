"""Clinical rows as FHIR R4 resources: one JSON document per row, built from native columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretide.operators.measurements import number_at, without_unit

# Codes that FHIR R4 allows for the coded columns.
GENDERS = ("male", "female", "other", "unknown")
ENCOUNTER_STATUSES = (
    "planned", "arrived", "triaged", "in-progress", "onleave", "finished", "cancelled", "entered-in-error", "unknown")
REQUEST_STATUSES = (
    "active", "on-hold", "cancelled", "completed", "entered-in-error", "stopped", "draft", "unknown")
ENCOUNTER_CLASS_SYSTEM = "http://terminology.hl7.org/CodeSystem/v3-ActCode"


def _text(name: str) -> Column:
    """A text column, NULL when blank."""
    return F.when(F.trim(name) != "", F.col(name))


def _within(value: Column, *path: str) -> Column:
    """``value`` wrapped in objects, outermost name last; ``[]`` puts it into a list. NULL stays NULL."""
    wrapped = value
    for name in path:
        wrapped = F.array(wrapped) if name == "[]" else F.struct(wrapped.alias(name))
    return F.when(value.isNotNull(), wrapped)


def _reference(resource: str, name: str) -> Column:
    return _within(F.concat(F.lit(f"{resource}/"), _text(name)), "reference")


def _code(name: str, codes: tuple[str, ...]) -> Column:
    """A column as one of ``codes``, whatever its case and outer spaces; any other text is ``unknown``."""
    code = F.lower(F.trim(name))
    return F.when(code.isin(*codes), code).otherwise("unknown")


def _time(name: str) -> Column:
    """A zone-less UTC time as FHIR writes it, independent of the session time zone."""
    return F.concat(F.replace(F.col(name).cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def _party() -> dict[str, Column]:
    return {
        "identifier": _within(_text("identifier"), "value", "[]"),
        "name": _within(_text("name"), "text", "[]"),
        "telecom": _within(_text("telecom"), "value", "[]"),
        "active": F.col("active"),
    }


def patient_members() -> dict[str, Column]:
    return _party() | {
        "gender": F.when(_text("gender").isNotNull(), _code("gender", GENDERS)),
        "birthDate": F.col("birth_date").cast("string"),
        "address": _within(_text("address"), "text", "[]"),
    }


def practitioner_members() -> dict[str, Column]:
    return _party() | {"qualification": _within(_text("specialty"), "text", "code", "[]")}


def encounter_members() -> dict[str, Column]:
    return {
        "status": _code("status", ENCOUNTER_STATUSES),
        "class": F.struct(F.lit(ENCOUNTER_CLASS_SYSTEM).alias("system"), F.lit("AMB").alias("code")),
        "subject": _reference("Patient", "patient_id"),
        "participant": _within(_reference("Practitioner", "practitioner_id"), "individual", "[]"),
        "period": _within(_time("encounter_date"), "start"),
        "reasonCode": _within(_text("reason"), "text", "[]"),
    }


def observation_members() -> dict[str, Column]:
    value, unit = _text("value"), _text("unit")
    reading = without_unit(F.col("value"), F.col("unit"))
    number = F.when(number_at(reading, 2).isNull(), number_at(reading, 1))
    with_unit = F.when(unit.isNull() | F.endswith(value, unit), value).otherwise(F.concat(value, F.lit(" "), unit))
    return {
        "status": F.lit("final"),
        "code": _within(_text("type"), "text"),
        "subject": _reference("Patient", "patient_id"),
        "encounter": _reference("Encounter", "encounter_id"),
        "effectiveDateTime": _time("recorded_at"),
        "valueQuantity": F.when(number.isNotNull(), F.struct(number.alias("value"), unit.alias("unit"))),
        "valueString": F.when(number.isNull(), with_unit),
    }


def medication_request_members() -> dict[str, Column]:
    return {
        "status": _code("status", REQUEST_STATUSES),
        "intent": F.lit("order"),
        "medicationCodeableConcept": _within(_text("medication_name"), "text"),
        "subject": _reference("Patient", "patient_id"),
        "requester": _reference("Practitioner", "practitioner_id"),
        "dosageInstruction": _within(_text("dosage"), "text", "[]"),
        "authoredOn": _time("created_at"),
    }


# Resource type and members of each table.
RESOURCES = {
    "patient": ("Patient", patient_members),
    "practitioner": ("Practitioner", practitioner_members),
    "encounter": ("Encounter", encounter_members),
    "observation": ("Observation", observation_members),
    "medication_request": ("MedicationRequest", medication_request_members),
}


def fhir_resources(rows: DataFrame, table: str) -> DataFrame:
    """One resource per distinct id of a clinical table: resource_type, id and the JSON text.

    NULL and blank columns have no member. A value that is one number becomes a quantity in its own
    unit; any other stays text.
    """
    resource_type, members = RESOURCES[table]
    body = F.struct(F.lit(resource_type).alias("resourceType"), "id", *[c.alias(n) for n, c in members().items()])
    return rows.dropDuplicates(["id"]).select(
        F.lit(resource_type).alias("resource_type"), "id", F.to_json(body, {"ignoreNullFields": "true"}).alias("resource"))
