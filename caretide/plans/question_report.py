"""The ten clinical questions answered in one run, each written as its own table.

1. active patients; 2. one patient's encounters; 3. one patient's
observations; 4. each patient's latest encounter; 5. patients seen by more
than one practitioner; 6. the top three medications; 7. practitioners who
never prescribed; 8. average encounters per patient; 9. patients with a
request but no encounter; 10. six-month retention per first-visit month.

Questions 2 and 3 look at the busiest patient (most encounters). Question 5
is answered with distinct practitioners, as asked; question 8 over patients
with an encounter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretide.operators import clinical, cohorts
from caretide.sources.tables import read_tables, work_dir, write_tables

QUESTION_TABLES = [
    "q01_active_patients",
    "q02_patient_encounters",
    "q03_patient_observations",
    "q04_latest_encounter",
    "q05_multi_practitioner_patients",
    "q06_top_medications",
    "q07_non_prescribers",
    "q08_avg_encounters_per_patient",
    "q09_medicated_without_encounter",
    "q10_cohort_retention",
]


def answers(tables: dict[str, DataFrame], patient_id: str | None = None) -> dict[str, DataFrame]:
    """The ten answers as lazy DataFrames, keyed by result table name."""
    enc = tables["encounter"]
    pid = patient_id if patient_id is not None else clinical.busiest_key(enc, "patient_id")
    return dict(zip(QUESTION_TABLES, [
        clinical.active_patients(tables["patient"]),
        clinical.patient_encounters(enc, pid),
        clinical.patient_observations(tables["observation"], pid),
        clinical.latest_encounter(enc),
        clinical.multi_practitioner_patients(enc),
        clinical.top_medications(tables["medication_request"], 3),
        clinical.non_prescribers(tables["practitioner"], tables["medication_request"]),
        clinical.avg_encounters_seen(enc),
        clinical.medicated_without_encounter(tables["patient"], enc, tables["medication_request"]),
        cohorts.cohort_retention(enc),
    ]))


def clinical_questions_report(spark: SparkSession, root: str, out_dir: str | None = None,
                              parallel: int = 4) -> DataFrame:
    """Write each of the ten answers as a Parquet table under ``out_dir``.

    The answers are independent, so up to ``parallel`` of them are written at
    once as concurrent Spark jobs; each is small beside the cluster, and one
    at a time would leave most task slots idle.

    Returns one row per question: question (its table name), path and rows.
    """
    out_dir = out_dir or work_dir(spark, "clinical_questions_report")
    tables = read_tables(spark, root, ["patient", "practitioner", "encounter", "observation", "medication_request"])
    paths = write_tables(answers(tables), out_dir, parallel)
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "question string, path string, rows bigint")
