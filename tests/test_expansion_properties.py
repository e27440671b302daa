"""Rule expansion against a plain-Python expansion of random rules."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caretide.model import TASK
from caretide.operators import schedule

RULES = ["none", "daily", "weekly", "monthly", "Weekly", "yearly"]


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def _nth(rule: str, start: dt.date, n: int) -> dt.date:
    if rule == "daily":
        return start + dt.timedelta(days=n)
    if rule == "weekly":
        return start + dt.timedelta(days=7 * n)
    if rule == "monthly":
        return _add_months(start, n)
    return start


def _expected(rows, until: dt.date | None):
    out = set()
    for task_id, rule, start, count, end in rows:
        if rule not in ("none", "daily", "weekly", "monthly"):
            continue
        n = 0
        while True:
            if rule == "none" and n > 0:
                break
            if until is None:
                limit = 1 if rule == "none" else (count or 0)
                if n >= limit:
                    break
            else:
                if rule != "none" and count is not None and n >= count:
                    break
            d = _nth(rule, start, n)
            if until is not None and (d > until or (end is not None and d > end)):
                break
            out.add((task_id, d))
            n += 1
    return out


task_rows = st.lists(
    st.tuples(
        st.sampled_from(RULES),
        st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2026, 12, 31)),
        st.one_of(st.none(), st.integers(min_value=-2, max_value=40)),
        st.one_of(st.none(), st.dates(min_value=dt.date(2022, 6, 1), max_value=dt.date(2027, 6, 30))),
    ),
    min_size=1, max_size=25,
)


def _frame(spark, rows):
    data = [(i, f"t{i}", None, start, rule, count, end, None) for i, (rule, start, count, end) in enumerate(rows)]
    return spark.createDataFrame(data, TASK.schema), [(i, r, s, c, e) for i, (r, s, c, e) in enumerate(rows)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=task_rows)
def test_expansion_matches_python(spark, rows):
    df, plain = _frame(spark, rows)
    got = {(r[0], r[1]) for r in schedule.expand_occurrences(df).collect()}
    assert got == _expected(plain, None)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=task_rows, until=st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2027, 6, 30)))
def test_bounded_expansion_matches_python(spark, rows, until):
    df, plain = _frame(spark, rows)
    got = [(r[0], r[1]) for r in schedule.occurrences_bounded(df, until).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(plain, until)
