"""Column expressions shared by the operators.

Every helper returns a native Spark ``Column``, so the expressions stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretide.model import OCCURRENCE_STATUSES

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: str | dt.date) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def yearmonth(c: ColumnOrName) -> Column:
    """'yyyy-MM' label of a date or timestamp."""
    return F.date_format(col(c), "yyyy-MM")


def month_index(c: ColumnOrName) -> Column:
    """Months since year 0 of a date: equal for dates of one calendar month."""
    return F.year(col(c)) * 12 + F.month(col(c)) - 1


def plus_months(ts: ColumnOrName, months: int | Column) -> Column:
    """A timestamp plus calendar months, time of day kept, day clamped to month end."""
    n = months if isinstance(months, Column) else F.lit(months)
    return col(ts) + F.make_ym_interval(F.lit(0), n.cast("int"))


def neg_epoch_micros(ts: ColumnOrName) -> Column:
    """Minus the microseconds since 1970 of a zone-less timestamp.

    Independent of the session time zone; the smallest value is the latest time.
    """
    return F.timestamp_diff("MICROSECOND", col(ts), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))


def midnight_utc(d: ColumnOrName) -> Column:
    """The instant at which a calendar date starts in UTC, as a zoned timestamp.

    Built from the day number, so it does not depend on the session time zone.
    """
    return F.timestamp_seconds(F.unix_date(col(d)).cast("bigint") * F.lit(86400))


def trimmed_length(c: ColumnOrName) -> Column:
    """Length in characters after dropping trailing spaces, as the length rules count."""
    return F.char_length(F.rtrim(col(c)))


def plain_text(c: ColumnOrName) -> Column:
    """Text in lower case, without outer spaces and with single inner ones, for comparing names."""
    return F.lower(F.regexp_replace(F.trim(col(c)), " +", " "))


def utc_day(ts: ColumnOrName) -> Column:
    """The UTC date of a zoned timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / 86_400_000_000).cast("int"))


def id_text(c: ColumnOrName) -> Column:
    """A key as text: UUIDs unchanged, integer keys in decimal."""
    return col(c).cast("string")


def is_valid_status(c: ColumnOrName) -> Column:
    return col(c).isin(*OCCURRENCE_STATUSES)


def seeded_pick(n: ColumnOrName, seed: int, tag: str, *keys: ColumnOrName) -> Column:
    """A 1-based index in 1..n drawn uniformly from a seeded hash of ``keys``.

    Unlike ``rand(seed)``, the draw depends only on the row's keys, so it is
    the same however the data is partitioned and on every retry of a task.
    """
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[col(k) for k in keys])
    return (F.pmod(h, col(n).cast("bigint")) + 1).cast("int")


def stamp_if_completed(status: ColumnOrName, occurrence_date: ColumnOrName,
                       completed_at: ColumnOrName) -> Column:
    """The completion rule: a Completed occurrence is stamped with midnight UTC of its date.

    Any other status keeps the stored stamp, so a reopened occurrence keeps it.
    """
    return F.when(col(status) == F.lit("Completed"), midnight_utc(occurrence_date)).otherwise(
        col(completed_at)
    )


def digest_uuid(*parts: ColumnOrName) -> Column:
    """A UUID-shaped key (lower-case hex, 8-4-4-4-12) from the MD5 digest of ``parts``.

    Unlike ``uuid()`` it is the same every time for the same parts, for loads
    whose keys must repeat across runs.
    """
    d = F.md5(F.concat_ws(":", *[col(p).cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(d, 1, 8), F.substring(d, 9, 4), F.substring(d, 13, 4),
        F.substring(d, 17, 4), F.substring(d, 21, 12),
    )
