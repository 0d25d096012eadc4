"""Column expressions shared by the jobs.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Exact arithmetic

def _as_integer(c: Column, scale: int) -> Column:
    """An exact decimal(38,0) holding ``c * 10**scale``."""
    if scale:
        c = c * F.lit(10 ** scale)
    return c.cast("decimal(38,0)")


def round_ratio(num: ColumnLike, den: ColumnLike, places: int, factor: int = 1,
                scale: int = 0) -> Column:
    """``num * factor / den`` rounded half away from zero, computed exactly.

    Dividing wide decimals in Spark keeps only six fractional digits, so
    rounding that quotient again can round twice (12.3449996 -> 12.345000 ->
    12.35). Here the quotient is formed in integers instead:
    ``(2 |n| 10^k + |d|) div (2 |d|)`` is the magnitude rounded half away
    from zero at ``k`` places. ``scale`` is the larger fractional scale of the
    two inputs (0 for integers). The result is NULL when either input is NULL
    or the denominator is 0, and has type decimal(28, places).
    """
    n = _col(num) * F.lit(factor) if factor != 1 else _col(num)
    d = _col(den)
    a = _as_integer(F.abs(n), scale)
    # A zero denominator becomes NULL, so the division never raises.
    b = F.nullif(_as_integer(F.abs(d), scale), F.lit(Decimal(0)))
    # ``div`` on exact decimals truncates toward zero and returns a long.
    q = F.call_function("div", a * F.lit(Decimal(2 * 10 ** places)) + b,
                        b * F.lit(Decimal(2)))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(Decimal(1))
    return (signed.cast("decimal(28,0)") * unit).cast(f"decimal(28,{places})")


def round_half_up(c: ColumnLike, places: int) -> Column:
    """Round a decimal half away from zero and type it decimal(28, places)."""
    return F.round(_col(c), places).cast(f"decimal(28,{places})")


def round_double(c: ColumnLike, places: int = 2) -> Column:
    """Round a double (for example an interpolated percentile).

    The double is first fixed to six decimal places, so a value such as
    8.199999999 rounds to 8.20 as the exact arithmetic would.
    """
    return F.round(_col(c).cast("decimal(38,6)"), places).cast(f"decimal(28,{places})")


def component_total(required: Sequence[ColumnLike],
                    optional: Sequence[ColumnLike] = ()) -> Column:
    """Sum of columns; optional ones count as 0 when NULL, required ones
    make the total NULL."""
    parts = [_col(c) for c in required] + [F.coalesce(_col(c), F.lit(0)) for c in optional]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


# ---------------------------------------------------------------------------
# Cleaning

def blank_to_default(c: ColumnLike, default: str = "Unknown") -> Column:
    """NULL, empty or all-space text becomes ``default``; anything else is
    kept exactly (not trimmed: a leading space or a tab stays)."""
    c = _col(c)
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(default)).otherwise(c)


def band(c: ColumnLike, thresholds: Sequence[tuple[object, str]], default: str) -> Column:
    """The label of the first ``c >= threshold`` in order, else ``default``
    (also for NULL)."""
    c = _col(c)
    expr = None
    for bound, label in thresholds:
        cond = c >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def status_flags(c: ColumnLike, values: Iterable[str], prefix: str = "is_") -> list[Column]:
    """One never-NULL boolean per value, compared exactly (case and spaces
    matter)."""
    c = _col(c)
    return [c.eqNullSafe(F.lit(v)).alias(f"{prefix}{v}") for v in values]


# ---------------------------------------------------------------------------
# Time

def truncate_ts(c: ColumnLike, unit: str) -> Column:
    """Zone-less timestamp truncated to ``unit`` (minute, hour, day, ...)."""
    return F.date_trunc(unit, _col(c)).cast("timestamp_ntz")


def monday_of(c: ColumnLike) -> Column:
    """The Monday on or before a date (ISO weeks)."""
    return F.trunc(_col(c), "week")


def usage_week_start(ts: ColumnLike) -> Column:
    """Usage weeks: the Monday bucket labelled one day early (a Sunday
    midnight), as a zone-less timestamp."""
    monday = F.trunc(F.to_date(_col(ts)), "week")
    return F.date_sub(monday, 1).cast("timestamp_ntz")


def usage_week_end(ts: ColumnLike) -> Column:
    """End label of a usage week: its Monday plus five days (a Saturday)."""
    monday = F.trunc(F.to_date(_col(ts)), "week")
    return F.date_add(monday, 5).cast("timestamp_ntz")


def month_start(c: ColumnLike) -> Column:
    return F.trunc(_col(c), "month")


def month_end(c: ColumnLike) -> Column:
    return F.last_day(_col(c))


def minutes_in_month(c: ColumnLike) -> Column:
    """Minutes in the calendar month of a date (41,760 in a leap February)."""
    return (F.dayofmonth(F.last_day(_col(c))) * F.lit(1440)).cast("int")


MINUTES_PER_WEEK = 10080


def age_hours(start: ColumnLike, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``, unrounded."""
    return F.timestamp_diff("MICROSECOND", _col(start), end).cast("double") / F.lit(3.6e9)


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date | dt.datetime) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def as_datetime(value: dt.date | dt.datetime | str) -> dt.datetime:
    """Normalise a run time given as a date, datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value


# ---------------------------------------------------------------------------
# Keys and schemas

def surrogate_key(cols: Sequence[ColumnLike], null_marker: str = "_null_",
                  sep: str = "-") -> Column:
    """Lower-case hex MD5 of the columns' texts joined by ``sep``, each NULL
    replaced by ``null_marker``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_marker)) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    schema = StructType.fromDDL(ddl)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
