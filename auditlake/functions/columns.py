"""Column expressions shared by the operators.

Every helper returns a native Spark ``Column`` so that it runs inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake import schemas

# 'yyyy-MM-dd HH:mm:ss[.fraction]' followed by a zone word, as csvlog writes times.
IST_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})? [A-Za-z][A-Za-z0-9_+/-]*$"

# An optionally signed decimal integer, surrounding blanks allowed.
INTEGER_TEXT_PATTERN = r"^\s*[+-]?\d+\s*$"

# The default target database of the loader.
DEFAULT_DATABASE = "appdb"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """An empty or space-only value becomes null; any other value is kept untrimmed.

    ``trim`` removes only the space character, so a tab-only value survives.
    """
    c = col(c)
    return F.when(F.trim(c) != F.lit(""), c)


def is_blank(c: str | Column) -> Column:
    """True for an empty or space-only value (null stays null)."""
    return F.trim(col(c)) == F.lit("")


def parse_ist(c: str | Column) -> Column:
    """Parse a csvlog time such as ``2025-03-10 13:44:15.123 IST`` into ``timestamp_ntz``.

    The zone word is dropped: log times are kept as the wall-clock time the
    server wrote. A value of any other shape gives null.
    """
    c = col(c)
    return F.when(c.rlike(IST_TEXT_PATTERN), F.substring_index(c, " ", 2).try_cast("timestamp_ntz"))


def parse_integer(c: str | Column, width: str = "bigint") -> Column:
    """Parse an integer text into ``int`` or ``bigint``; anything else gives null."""
    c = col(c)
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), F.trim(c).try_cast(width))


def typed_field(name: str, c: str | Column | None = None) -> Column:
    """Cast one raw csvlog text field to its typed column."""
    c = col(name) if c is None else col(c)
    dtype = schemas.LOG_FIELD_TYPES[name]
    if name in schemas.TIME_FIELDS:
        return parse_ist(c)
    if name in schemas.INT_FIELDS:
        return parse_integer(c, "int")
    if name in schemas.LONG_FIELDS:
        return parse_integer(c, "bigint")
    return c.cast(dtype)


def cast_failed(name: str) -> Column:
    """True when a raw field holds a value that does not cast to its type."""
    return F.col(name).isNotNull() & typed_field(name).isNull()


def in_target_database(database: str = DEFAULT_DATABASE, c: str | Column = "database_name") -> Column:
    """Rows of the target database, compared trimmed and lower-cased, plus rows with no database.

    '' and space-only names do not match, so they are dropped.
    """
    c = col(c)
    return c.isNull() | (F.lower(F.trim(c)) == F.lit(database.strip().lower()))


def is_error(severity: str | Column = "error_severity", levels: tuple[str, ...] = ("ERROR",)) -> Column:
    """True when the trimmed, upper-cased severity is one of ``levels``."""
    return F.upper(F.trim(col(severity))).isin(*levels)


def error_message(
    message: str | Column = "message", severity: str | Column = "error_severity", levels: tuple[str, ...] = ("ERROR",)
) -> Column:
    """The message of rows whose severity is ERROR (or one of ``levels``); null otherwise."""
    return F.when(is_error(severity, levels), col(message))


def millis_between(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds from ``start`` to ``end`` for ``timestamp_ntz`` values."""
    return F.timestamp_diff("MILLISECOND", col(start), col(end))


def file_name(path: str | Column = "log_file_path") -> Column:
    """The last segment of a path."""
    return F.substring_index(col(path), "/", -1)


def is_csv_log_name(name: Column) -> Column:
    """File names matching ``postgresql_*.csv``, case-sensitive."""
    return name.rlike(r"^postgresql_.*\.csv$")


def file_date(path: str | Column = "log_file_path") -> Column:
    """The date in a log file name: the second '_' token of the stem, read as yyyyMMdd.

    ``postgresql_20250320_1200.csv`` gives 2025-03-20; further tokens are ignored.
    A name without a valid date gives null.
    """
    stem = F.regexp_replace(file_name(path), r"\.[^.]*$", "")
    token = F.split_part(stem, F.lit("_"), F.lit(2))
    parsed = F.try_to_timestamp(token, F.lit("yyyyMMdd")).cast("date")
    return F.when(token.rlike(r"^\d{8}$"), parsed)


def normalize_path(c: str | Column) -> Column:
    """Strip the ``file:`` scheme Spark adds to local paths, so listings and scans compare."""
    return F.regexp_replace(col(c), r"^file:(//)?(?=/)", "")
