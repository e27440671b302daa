"""Clinical operators on a hand-built edge case: month ends, NULL dates, ties and gaps.

All rows are made up for the test; short labels stand in for UUIDs.
"""

from __future__ import annotations

import datetime as dt

import pytest

from caretide.model import ENCOUNTER, MEDICATION_REQUEST, OBSERVATION, PATIENT, PRACTITIONER
from caretide.operators import clinical, cohorts

T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    active = {"p1": True, "p2": True, "p3": False, "p4": None, "p5": True, "p6": True, "p7": True}
    patient = spark.createDataFrame(
        [(p, f"MRN-{p}", f"Name {p}", "Other", None, None, None, a, T(2025, 1, 1)) for p, a in active.items()],
        PATIENT.schema,
    )
    practitioner = spark.createDataFrame(
        [(d, f"NPI-{d}", f"Dr {d}", None, None, True, T(2025, 1, 1)) for d in ("d1", "d2", "d3")],
        PRACTITIONER.schema,
    )
    enc_rows = [
        ("e01", "p1", "d1", "finished", T(2025, 1, 31, 9)),
        ("e02", "p1", "d1", "finished", T(2025, 7, 31, 9)),
        ("e03", "p2", "d1", "finished", T(2025, 2, 28, 10)),
        ("e04", "p2", "d2", "planned", T(2025, 8, 31, 10)),
        ("e05", "p2", "d2", "cancelled", T(2025, 8, 31, 10)),
        ("e06", "p3", "d1", "finished", T(2025, 1, 10, 8)),
        ("e07", "p3", None, "in-progress", None),
        ("e08", "p4", "d2", "finished", T(2025, 1, 15, 12)),
        ("e09", "p4", "d3", "finished", T(2025, 3, 1, 12)),
        ("e10", "p4", "d3", "finished", T(2025, 12, 1, 12)),
        ("e11", "p7", "d1", "planned", None),
    ]
    encounter = spark.createDataFrame([r + (None, T(2025, 1, 1)) for r in enc_rows], ENCOUNTER.schema)
    observation = spark.createDataFrame(
        [(f"o{i}", "p1", None, "Heart Rate", v, "bpm", T(2025, 1, 1)) for i, v in enumerate(["99", "140", "100", "36.6"])],
        OBSERVATION.schema,
    )
    reqs = [("p5", "d1", "Aspirin"), ("p5", "d1", "Aspirin"), ("p1", "d2", "Aspirin"), ("p1", "d1", "Metformin"),
            ("p2", "d1", "Metformin"), ("p2", "d2", "Ibuprofen"), ("p4", "d2", "Lisinopril")]
    request = spark.createDataFrame(
        [(f"m{i}", p, d, m, None, "active", T(2025, 1, 1)) for i, (p, d, m) in enumerate(reqs)],
        MEDICATION_REQUEST.schema,
    )
    return {"patient": patient, "practitioner": practitioner, "encounter": encounter,
            "observation": observation, "medication_request": request}


def _ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_active_and_per_patient_lists(tables):
    assert _ids(clinical.active_patients(tables["patient"])) == ["p1", "p2", "p5", "p6", "p7"]
    assert [r["id"] for r in clinical.patient_encounters(tables["encounter"], "p3").collect()] == ["e06", "e07"]
    values = [r["value"] for r in clinical.patient_observations(tables["observation"], "p1").collect()]
    assert values == ["99", "36.6", "140", "100"]


def test_latest_encounters(tables):
    enc = {r["id"]: (r["patient_id"], r["encounter_date"], r["status"]) for r in tables["encounter"].collect()}
    ties = sorted(tuple(r) for r in clinical.latest_encounters_with_ties(tables["encounter"]).collect())
    assert ties == sorted(enc[e] for e in ("e02", "e04", "e05", "e06", "e10"))
    one = [tuple(r) for r in clinical.latest_encounter(tables["encounter"]).collect()]
    assert one == sorted((enc[e] for e in ("e02", "e04", "e07", "e10", "e11")), key=lambda r: r[0])


def test_repeat_and_multi_practitioner(tables):
    counts = [tuple(r) for r in clinical.repeat_encounter_counts(tables["encounter"]).collect()]
    assert counts == [("p4", 3), ("p2", 3), ("p1", 2)]
    assert _ids(clinical.repeat_encounter_patients(tables["encounter"]), "patient_id") == ["p1", "p2", "p4"]
    assert _ids(clinical.multi_practitioner_patients(tables["encounter"]), "patient_id") == ["p2", "p4"]


def test_medications_and_prescribers(tables):
    top = [tuple(r) for r in clinical.top_medications(tables["medication_request"], 3).collect()]
    assert top == [("Aspirin", 3), ("Metformin", 2), ("Ibuprofen", 1)]
    assert _ids(clinical.non_prescribers(tables["practitioner"], tables["medication_request"])) == ["d3"]
    assert [r["id"] for r in clinical.medicated_without_encounter(
        tables["patient"], tables["encounter"], tables["medication_request"]).collect()] == ["p5"]


def test_averages_round_half_up_once(tables):
    assert clinical.avg_encounters_seen(tables["encounter"]).first()[0] == 2.2
    assert clinical.avg_encounters_all(tables["encounter"], tables["patient"]).first()[0] == 1.57


def test_averages_on_empty_tables(spark, tables):
    empty_enc = tables["encounter"].limit(0)
    assert clinical.avg_encounters_seen(empty_enc).first()[0] is None
    assert clinical.avg_encounters_all(empty_enc, tables["patient"].limit(0)).first()[0] is None
    assert clinical.avg_encounters_all(empty_enc, tables["patient"]).first()[0] == 0.0


def test_cohorts_at_month_ends(tables):
    span = sorted(tuple(r) for r in cohorts.cohort_long_span(tables["encounter"]).collect())
    assert span == [("2025-01", 1), ("2025-02", 1)]
    assert [tuple(r) for r in cohorts.cohort_retention(tables["encounter"]).collect()] == [("2025-01", 2)]
    rate = {r["yearmonth"]: (r["cohort_size"], r["retained_patients"])
            for r in cohorts.cohort_retention_rate(tables["encounter"]).collect()}
    assert rate == {"2025-01": (3, 2), "2025-02": (1, 0)}
