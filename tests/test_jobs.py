"""Jobs that write tables: results against reference SQL, reruns and stopped runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from caretide.model import TASK_OCCURRENCE
from caretide.plans import loads, question_report, task_jobs
from caretide.sources.tables import append_batch, raise_unless_missing, read_append_table, read_table
from tests.oracle import assert_same_rows, duck

CASES = [
    ("load_clinical_tables", loads.load_clinical_tables, loads.LOAD_CLINICAL_TABLES_SQL),
    ("load_task_tables", loads.load_task_tables, loads.LOAD_TASK_TABLES_SQL),
    ("quarantine_load_encounters", loads.quarantine_load_encounters, loads.QUARANTINE_LOAD_ENCOUNTERS_SQL),
    ("quarantine_load_tables", loads.quarantine_load_tables, loads.QUARANTINE_LOAD_TABLES_SQL),
    ("regenerate_occurrences", task_jobs.regenerate_occurrences, task_jobs.REGENERATE_OCCURRENCES_SQL),
    ("occurrence_history", task_jobs.occurrence_history, task_jobs.OCCURRENCE_HISTORY_SQL),
    ("validated_append", loads.validated_append, loads.VALIDATED_APPEND_SQL),
    ("materialize_occurrences", task_jobs.materialize_occurrences, task_jobs.MATERIALIZE_OCCURRENCES_SQL),
    ("apply_status_changes", task_jobs.apply_status_changes, task_jobs.APPLY_STATUS_CHANGES_SQL),
    ("update_status", task_jobs.update_status, task_jobs.UPDATE_STATUS_SQL),
    ("delete_tasks_cascade", task_jobs.delete_tasks_cascade, task_jobs.DELETE_TASKS_CASCADE_SQL),
    ("delete_persons_cascade", task_jobs.delete_persons_cascade, task_jobs.DELETE_PERSONS_CASCADE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, scratch, name, job, sql):
    assert_same_rows(job(spark, sf001, out_dir=f"{scratch}/{name}"), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, scratch, name, job, sql):
    assert_same_rows(job(spark, odd_dir, out_dir=f"{scratch}/{name}"), sql, odd_dir)


def test_dirty_load_writes_only_violations(spark, sf001, scratch):
    out = f"{scratch}/load"
    v = loads.load_clinical_tables(spark, sf001, out_dir=out)
    assert v.count() > 0
    assert os.path.isdir(f"{out}/violations") and not loads.loaded_tables(spark, out, ["patient"])


def test_clean_load_writes_typed_tables_with_comments(spark, sf001, scratch):
    out = f"{scratch}/clean"
    person = read_table(spark, sf001, "person").dropDuplicates(["id"])
    task = read_table(spark, sf001, "task").where("recurrence IN ('none','daily','weekly','monthly')") \
        .where("length(title) <= 255 AND (description IS NULL OR length(description) <= 255)")
    tables = {"person": person, "task": task,
              "task_assignment": read_table(spark, sf001, "task_assignment").limit(0),
              "task_occurrence": read_table(spark, sf001, "task_occurrence").limit(0)}
    v = loads.load_all_or_nothing(tables, loads.task_load_violations(tables), out)
    assert v.isEmpty()
    written = loads.loaded_tables(spark, out, ["task"])["task"]
    assert written.schema["title"].metadata["comment"] == "Task name"
    assert written.count() == task.count()


def test_materialize_is_safe_to_rerun(spark, sf001, scratch):
    table = f"{scratch}/occ"
    append_batch(read_table(spark, sf001, "task_occurrence"), table, 0)
    task = read_table(spark, sf001, "task")
    first = task_jobs.materialize_into(task, table).count()
    assert first > 0
    assert task_jobs.materialize_into(task, table).count() == 0
    stored = read_append_table(spark, table, TASK_OCCURRENCE.schema)
    assert stored.select("id").distinct().count() == stored.count()


def test_materialize_after_a_stop_equals_one_clean_run(spark, sf001, scratch):
    task = read_table(spark, sf001, "task")
    clean = f"{scratch}/clean"
    append_batch(read_table(spark, sf001, "task_occurrence"), clean, 0)
    task_jobs.materialize_into(task, clean)

    stopped = f"{scratch}/stopped"
    append_batch(read_table(spark, sf001, "task_occurrence"), stopped, 0)
    first_id = duck("SELECT max(id) + 1 FROM task_occurrence", sf001)[0][0]
    # A job stopped while committing leaves unfinished files and some finished ones in the batch folder.
    os.makedirs(f"{stopped}/batch={first_id}/stopped/_temporary/0", exist_ok=True)
    with open(f"{stopped}/batch={first_id}/stopped/_temporary/0/part-00000.parquet", "wb") as f:
        f.write(b"unfinished")
    half = read_append_table(spark, clean, TASK_OCCURRENCE.schema).where(f"id >= {first_id} AND id % 2 = 0")
    half.write.parquet(f"{stopped}/batch={first_id}/half")
    task_jobs.materialize_into(task, stopped)

    a = read_append_table(spark, clean, TASK_OCCURRENCE.schema)
    b = read_append_table(spark, stopped, TASK_OCCURRENCE.schema)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_assign_schedule_windows(spark, sf001, scratch):
    out = task_jobs.assign_schedule(spark, sf001, out_dir=f"{scratch}/sched")
    expected = duck(
        "SELECT count(*) FROM task WHERE recurrence = 'none' OR "
        "(recurrence IN ('daily','weekly','monthly') AND recurrence_count >= 1)", sf001)
    assert out.count() == sum(
        r[0] for r in duck(f"SELECT count(*) FROM ({__import__('caretide.plans.task_reports', fromlist=['x']).EXPAND_OCCURRENCES_SQL})", sf001))
    assert expected[0][0] > 0
    persons = {r[0] for r in duck("SELECT id FROM person", sf001)}
    rec = dict(duck("SELECT id, recurrence FROM task", sf001))
    span = {"monthly": 5, "none": 7, "weekly": 6, "daily": 0}
    rows = out.collect()
    for r in rows:
        assert r["person_id"] in persons
        assert (r["assigned_to"] - r["assigned_from"]).days == span[rec[r["task_id"]]]
    keys = [(r["task_id"], r["assigned_from"]) for r in rows]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)
    chosen = {r["person_id"] for r in rows}
    assert len(chosen) > 1


def test_clinical_questions_report_writes_ten_tables(spark, sf001, scratch):
    out = question_report.clinical_questions_report(spark, sf001, out_dir=f"{scratch}/q").collect()
    assert [r["question"] for r in out] == question_report.QUESTION_TABLES
    assert all(os.path.isdir(r["path"]) for r in out)
    assert dict((r["question"], r["rows"]) for r in out)["q06_top_medications"] == 3


def test_create_model_tables_is_safe_to_rerun(spark, scratch):
    first = loads.create_model_tables(spark, location=f"{scratch}/model", database="caretide_test")
    again = loads.create_model_tables(spark, location=f"{scratch}/model", database="caretide_test")
    assert first.count() == again.count() == 59
    cols = {f.name: f for f in spark.table("caretide_test.task").schema.fields}
    assert cols["title"].metadata.get("comment") == "Task name"
    spark.sql("INSERT INTO caretide_test.task (id, title, start_date) VALUES (1, 'x', DATE'2026-01-01')")
    row = spark.table("caretide_test.task").first()
    assert row["recurrence"] == "none" and row["created_at"] is not None


def test_clean_batch_is_appended_whole(spark, sf001, scratch):
    from caretide.model import ENCOUNTER

    t = {n: read_table(spark, sf001, n) for n in ("encounter", "patient", "practitioner")}
    good = t["encounter"].join(t["patient"].select(F.col("id").alias("patient_id")), "patient_id", "left_semi") \
        .where("practitioner_id IS NULL AND status IS NOT NULL AND length(status) <= 50").dropDuplicates(["id"])
    table = f"{scratch}/enc"
    half = good.where("created_at < '2026-01-01'")
    append_batch(half, table, 0)
    rest = good.where("NOT (created_at < '2026-01-01')")
    v = loads.append_if_valid(spark, table, rest, ENCOUNTER, {"patient": t["patient"], "practitioner": t["practitioner"]},
                              f"{scratch}/v1", 1)
    assert v.isEmpty()
    assert read_append_table(spark, table, ENCOUNTER.schema).count() == good.count()
    again = loads.append_if_valid(spark, table, rest.limit(3), ENCOUNTER,
                                  {"patient": t["patient"], "practitioner": t["practitioner"]}, f"{scratch}/v2", 2)
    assert again.where("rule = 'unique'").count() == 3
    assert read_append_table(spark, table, ENCOUNTER.schema).count() == good.count()


def _people_tables(spark):
    from caretide.model import PERSON, TASK_ASSIGNMENT, TASK_OCCURRENCE

    d = __import__("datetime").date
    person = spark.createDataFrame([(1, "Ann", None), (2, "Bo", None), (3, "Cy", None)], PERSON.schema)
    asg = spark.createDataFrame(
        [(1, 10, 2, d(2026, 1, 1), None), (2, 11, 2, d(2026, 2, 1), None), (3, 10, 1, d(2026, 1, 1), None)],
        TASK_ASSIGNMENT.schema,
    )
    occ = spark.createDataFrame([(1, 10, d(2026, 1, 5), "Not Started", 3, None)], TASK_OCCURRENCE.schema)
    return {"person": person, "task_assignment": asg, "task_occurrence": occ}


def test_person_delete_cascades_to_assignments(spark, scratch):
    tables = _people_tables(spark)
    ids = spark.createDataFrame([(2,)], "id long")
    removed = sorted(map(tuple, task_jobs.delete_persons(tables, ids, f"{scratch}/ok").collect()))
    assert removed == [("person", "2"), ("task_assignment", "1"), ("task_assignment", "2")]
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/ok/person").collect()) == [1, 3]
    assert [r["id"] for r in spark.read.parquet(f"{scratch}/ok/task_assignment").collect()] == [3]


def test_person_delete_is_refused_when_an_occurrence_names_one(spark, scratch):
    tables = _people_tables(spark)
    ids = spark.createDataFrame([(2,), (3,)], "id long")
    assert task_jobs.delete_persons(tables, ids, f"{scratch}/no").count() == 0
    blockers = spark.read.parquet(f"{scratch}/no/blockers").collect()
    assert [(r["table_name"], r["column_name"], r["row_id"]) for r in blockers] == [
        ("task_occurrence", "assigned_person_id", "1")]
    assert not os.path.exists(f"{scratch}/no/person")


def test_task_delete_removes_orphan_children(spark, scratch):
    from caretide.model import TASK

    tables = _people_tables(spark)
    d = __import__("datetime").date
    tables["task"] = spark.createDataFrame([(10, "t", None, d(2026, 1, 1), "daily", 5, None, None)], TASK.schema)
    ids = spark.createDataFrame([(11,)], "id long")  # no task row has id 11
    removed = sorted(map(tuple, task_jobs.delete_tasks(tables, ids, f"{scratch}/t").collect()))
    assert removed == [("task_assignment", "2")]


def test_only_a_missing_path_passes_for_an_empty_table(spark, scratch):
    assert read_append_table(spark, f"{scratch}/nothing", TASK_OCCURRENCE.schema).count() == 0
    with pytest.raises(AnalysisException) as other:
        spark.sql("SELECT no_such_column")
    with pytest.raises(AnalysisException):
        raise_unless_missing(other.value)


def test_a_load_stopped_between_tables_shows_none(spark, sf001, scratch, monkeypatch):
    tables = {"person": read_table(spark, sf001, "person"), "task": read_table(spark, sf001, "task")}
    clean = spark.createDataFrame([], "table_name string, rule string, column_name string, row_id string")
    write = loads.write_tables

    def stop_after_one(frames, out_dir):
        write({"person": frames["person"]}, out_dir)
        raise RuntimeError("stopped")

    monkeypatch.setattr(loads, "write_tables", stop_after_one)
    with pytest.raises(RuntimeError, match="stopped"):
        loads.load_all_or_nothing(tables, clean, f"{scratch}/stopped")
    assert not loads.loaded_tables(spark, f"{scratch}/stopped", ["person", "task"])
