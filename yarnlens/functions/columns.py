"""Column expressions shared by the jobs.

These are built-in Spark expressions only, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from yarnlens.functions import patterns


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; everything else is unchanged."""
    c = col_or(c)
    return F.when(c != F.lit(""), c)


def strip_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(col_or(c), "\r\\z", "")


def parse_int(c: Column | str, type_name: str = "int") -> Column:
    """Whole numbers (optional sign, surrounding spaces allowed) as integers.

    Anything else, such as ``12.5``, ``N/A`` or an out-of-range value, is NULL.
    """
    t = F.trim(col_or(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(type_name))


def finite_double(c: Column | str) -> Column:
    """Text to double; NULL unless the text is a finite number."""
    d = col_or(c).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def name_parts(path: Column | str) -> Column:
    """A log file's base name without its last extension and any ``.log``, split on ``_``."""
    base = F.substring_index(col_or(path), "/", -1)
    stem = F.regexp_replace(base, r"\.[^.]*$", "")
    return F.split(F.regexp_replace(stem, r"\.log", ""), "_", -1)


def cadence_label(code: Column | str) -> Column:
    """The cadence label of an SC folder code (86 ``Daily`` ... 90 ``Cal Monthly``)."""
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(patterns.CADENCE_LABELS.items())])
    return F.try_element_at(table, col_or(code))


def log_timestamp(date: Column | str, clock: Column | str) -> Column:
    """``yy/MM/dd`` and ``HH:mm:ss`` as a timestamp; NULL if either is missing or invalid."""
    text = F.concat(col_or(date), F.lit(" "), col_or(clock))
    return F.try_to_timestamp(text, F.lit("yy/MM/dd HH:mm:ss"))


def widen_year(date: Column | str) -> Column:
    """Old files kept one year digit (``9/01/10``); restore it as ``19/01/10``."""
    c = col_or(date)
    return F.when(c.rlike(r"^[0-9]/[0-9]{2}/[0-9]{2}$"), F.concat(F.lit("1"), c)).otherwise(c)


def size_label(n: Column | str, unit: Column | str) -> Column:
    """Number, a space and the unit; NULL if either part is NULL."""
    return F.concat(col_or(n), F.lit(" "), col_or(unit))


def _power_of(unit: Column) -> Column:
    expr = None
    for name, power in patterns.UNIT_POWERS.items():
        expr = (F.when(unit == name, F.lit(power)) if expr is None
                else expr.when(unit == name, F.lit(power)))
    return expr


def to_bytes(n: Column | str, unit: Column | str, legacy: bool = False) -> Column:
    """A quantity in bytes.

    By default B, KB, MB, GB and TB convert with base 1024 and any other unit
    gives NULL.  ``legacy=True`` reproduces the original reports: only KB and
    MB convert and every other unit keeps the number unchanged.
    """
    n, unit = col_or(n), col_or(unit)
    if legacy:
        out = n
        for name, factor in patterns.LEGACY_SIZE_FACTORS.items():
            out = F.when(unit == name, n * F.lit(factor)).otherwise(out)
        return out
    return n * F.pow(F.lit(1024.0), _power_of(unit))


def to_kilobytes(n: Column | str, unit: Column | str, legacy: bool = False) -> Column:
    """A quantity in kilobytes, with the rules of :func:`to_bytes` shifted by one power."""
    n, unit = col_or(n), col_or(unit)
    if legacy:
        out = n
        for name, factor in patterns.LEGACY_FREE_FACTORS.items():
            out = F.when(unit == name, n * F.lit(factor)).otherwise(out)
        return out
    return n * F.pow(F.lit(1024.0), _power_of(unit) - F.lit(1))


def from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the fraction; NULL outside the years 1 to 9999."""
    ms = col_or(ms)
    return F.when(ms.between(-62135596800000, 253402300799999), F.timestamp_millis(ms))


def duration_minutes(elapsed_ms: Column | str) -> Column:
    """Whole minutes of a duration in milliseconds, truncated toward zero."""
    ms = col_or(elapsed_ms)
    return ((ms - ms % F.lit(60000)) / F.lit(60000)).cast("int")


def duration_seconds(elapsed_ms: Column | str) -> Column:
    """Seconds left over after whole minutes, truncated toward zero (may be negative).

    Remainders keep the sign of the duration, so this is exact integer math.
    """
    rest = col_or(elapsed_ms) % F.lit(60000)
    return ((rest - rest % F.lit(1000)) / F.lit(1000)).cast("int")


def duration_label(minutes: Column | str, seconds: Column | str) -> Column:
    """``<m> mins <s> sec``; minutes never roll into hours."""
    return F.concat(col_or(minutes).cast("string"), F.lit(" mins "),
                    col_or(seconds).cast("string"), F.lit(" sec"))


def date_folder(path: Column | str) -> Column:
    """The ``yyyy-MM-dd`` folder in a path, as a date (NULL if there is none)."""
    text = F.regexp_extract(col_or(path), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.try_to_date(blank_to_null(text), "yyyy-MM-dd")
