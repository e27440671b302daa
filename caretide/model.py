"""The declared data model: nine tables, their types and their table rules.

Two models live side by side:

* the clinical model (patient, practitioner, encounter, observation,
  medication_request), keyed by lower-case UUID text, and
* the task model (person, task, task_assignment, task_occurrence), keyed by
  integer serials.

Each table is described once, as a :class:`TableSpec`, and every job reads its
rules from here: the Spark schema with column comments, the required
columns, length limits, value lists, unique keys, references and defaults.
Parquet keeps none of these rules on write, so the integrity jobs in
:mod:`caretide.operators.integrity` enforce them over whole tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Values of the two enforced value lists of the task model.
RECURRENCE_VALUES = ("none", "daily", "weekly", "monthly")
OCCURRENCE_STATUSES = ("Not Started", "In Progress", "Completed")

# Value lists the clinical model documents in column comments but never enforces.
PATIENT_GENDERS = ("Male", "Female", "Other", "Unknown")
ENCOUNTER_STATUSES = ("planned", "in-progress", "finished", "cancelled")
MEDICATION_REQUEST_STATUSES = ("active", "completed", "cancelled")

# A missing assignment start is read as this date by the stricter assignment index.
ASSIGNMENT_OPEN_START = "1900-01-01"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None
    comment: str | None = None
    # Default for a column omitted on load: a literal, or one of the markers
    # "now" (load time), "uuid" (a fresh UUID) and "serial" (next integer key).
    default: object = None


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    on_delete: str  # "cascade" or "refuse"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    references: tuple[Reference, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    documented_values: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        """Spark schema with the declared column comments in field metadata."""
        fields = []
        for c in self.columns:
            meta = {"comment": c.comment} if c.comment else {}
            fields.append(T.StructField(c.name, c.dtype, not c.required, meta))
        return T.StructType(fields)

    @property
    def loose_schema(self) -> T.StructType:
        """The schema with every column nullable, for raw rows that may break the rules."""
        return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in self.schema.fields])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def length_limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length}

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


S = T.StringType()
NTZ = T.TimestampNTZType()
TZ = T.TimestampType()
DATE = T.DateType()
BIGINT = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()

PATIENT = TableSpec(
    "patient",
    (
        Column("id", S, True, default="uuid"),
        Column("identifier", S, True, 255, "Patient identifier"),
        Column("name", S, True, 255, "Patient full name"),
        Column("gender", S, False, 10, "Male, Female, Other, Unknown"),
        Column("birth_date", DATE, comment="Patient date of birth"),
        Column("address", S, comment="Full address as a single text field"),
        Column("telecom", S, False, 255, "Contact details, can be phone or email"),
        Column("active", BOOL, comment="Whether the patient is active", default=True),
        Column("created_at", NTZ, default="now"),
    ),
    unique_keys=(("id",), ("identifier",)),
    documented_values={"gender": PATIENT_GENDERS},
)

PRACTITIONER = TableSpec(
    "practitioner",
    (
        Column("id", S, True, default="uuid"),
        Column("identifier", S, True, 255, "Practitioner identifier"),
        Column("name", S, True, 255, "Practitioner full name"),
        Column("specialty", S, False, 255, "Medical specialty, e.g., Cardiology"),
        Column("telecom", S, False, 255, "Contact details"),
        Column("active", BOOL, comment="Whether the practitioner is active", default=True),
        Column("created_at", NTZ, default="now"),
    ),
    unique_keys=(("id",), ("identifier",)),
)

ENCOUNTER = TableSpec(
    "encounter",
    (
        Column("id", S, True, default="uuid"),
        Column("patient_id", S, True, comment="Reference to Patient"),
        Column("practitioner_id", S, comment="Practitioner responsible"),
        Column("status", S, True, 50, "planned, in-progress, finished, cancelled"),
        Column("encounter_date", NTZ, comment="Date and time of encounter", default="now"),
        Column("reason", S, comment="Reason for the visit"),
        Column("created_at", NTZ, default="now"),
    ),
    unique_keys=(("id",),),
    references=(
        Reference("patient_id", "patient", "refuse"),
        Reference("practitioner_id", "practitioner", "refuse"),
    ),
    documented_values={"status": ENCOUNTER_STATUSES},
)

OBSERVATION = TableSpec(
    "observation",
    (
        Column("id", S, True, default="uuid"),
        Column("patient_id", S, True, comment="Reference to Patient"),
        Column("encounter_id", S, comment="Reference to Encounter"),
        Column("type", S, True, 255, "Type of observation, e.g., blood pressure"),
        Column("value", S, True, 255, "Value of the observation, e.g., 120/80 mmHg"),
        Column("unit", S, False, 50, "Unit of measurement, e.g., mmHg, bpm"),
        Column("recorded_at", NTZ, comment="Time the observation was recorded", default="now"),
    ),
    unique_keys=(("id",),),
    references=(
        Reference("patient_id", "patient", "refuse"),
        Reference("encounter_id", "encounter", "refuse"),
    ),
)

MEDICATION_REQUEST = TableSpec(
    "medication_request",
    (
        Column("id", S, True, default="uuid"),
        Column("patient_id", S, True, comment="Reference to Patient"),
        Column("practitioner_id", S, True, comment="Prescribing practitioner"),
        Column("medication_name", S, True, 255, "Name of prescribed medication"),
        Column("dosage", S, False, 255, "Dosage instructions"),
        Column("status", S, True, 50, "active, completed, cancelled"),
        Column("created_at", NTZ, default="now"),
    ),
    unique_keys=(("id",),),
    references=(
        Reference("patient_id", "patient", "refuse"),
        Reference("practitioner_id", "practitioner", "refuse"),
    ),
    documented_values={"status": MEDICATION_REQUEST_STATUSES},
)

PERSON = TableSpec(
    "person",
    (
        Column("id", BIGINT, True, default="serial"),
        Column("full_name", S, True, 255, "Full name of the person who can be assigned tasks"),
        Column("created_at", TZ, default="now"),
    ),
    unique_keys=(("id",),),
)

TASK = TableSpec(
    "task",
    (
        Column("id", BIGINT, True, default="serial"),
        Column("title", S, True, 255, "Task name"),
        Column("description", S, False, 255, "Describes the task and respective requirements"),
        Column("start_date", DATE, True, comment="Date the task is set to start"),
        Column("recurrence", S, True, comment="Recurrence pattern (daily, weekly, monthly)", default="none"),
        Column("recurrence_count", INT, comment="Number of occurrences for respective task"),
        Column("recurrence_end_date", DATE, comment="End date for recurring tasks"),
        Column("created_at", TZ, default="now"),
    ),
    unique_keys=(("id",),),
    domains={"recurrence": RECURRENCE_VALUES},
)

TASK_ASSIGNMENT = TableSpec(
    "task_assignment",
    (
        Column("id", BIGINT, True, default="serial"),
        Column("task_id", BIGINT, True),
        Column("person_id", BIGINT, True),
        Column("assigned_from", DATE, comment="Assignment date window for a given person for a given task"),
        Column("assigned_to", DATE, comment="Assignment end date for a given person for a given task"),
    ),
    unique_keys=(("id",), ("task_id", "person_id", "assigned_from", "assigned_to")),
    references=(
        Reference("task_id", "task", "cascade"),
        Reference("person_id", "person", "cascade"),
    ),
)

TASK_OCCURRENCE = TableSpec(
    "task_occurrence",
    (
        Column("id", BIGINT, True, default="serial"),
        Column("task_id", BIGINT),
        Column("occurrence_date", DATE, True, comment="Expected due date for this task occurrence"),
        Column(
            "status", S, True,
            comment="Status of the task occurrence (Not Started, In Progress, Completed)",
            default="Not Started",
        ),
        Column(
            "assigned_person_id", BIGINT,
            comment="Person assigned to this task for this a specific occurrence",
        ),
        Column("completed_at", TZ, comment="Timestamp when the task occurrence was completed"),
    ),
    unique_keys=(("id",), ("task_id", "occurrence_date")),
    references=(
        Reference("task_id", "task", "cascade"),
        Reference("assigned_person_id", "person", "refuse"),
    ),
    domains={"status": OCCURRENCE_STATUSES},
)

# The status change feed is an input, not a model table: it has no rules of its own.
STATUS_CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", BIGINT, False),
    T.StructField("occurrence_id", BIGINT, False),
    T.StructField("status", S, False),
    T.StructField("changed_by", BIGINT, True),
    T.StructField("changed_at", TZ, False),
    T.StructField("received_at", TZ, False),
])

CLINICAL_TABLES = (PATIENT, PRACTITIONER, ENCOUNTER, OBSERVATION, MEDICATION_REQUEST)
TASK_TABLES = (PERSON, TASK, TASK_ASSIGNMENT, TASK_OCCURRENCE)
MODEL_TABLES = CLINICAL_TABLES + TASK_TABLES
SPECS = {t.name: t for t in MODEL_TABLES}
