"""Operators on log records: database filter, blank cleaning, typing, first-seen collapse.

A *raw record* frame has ``log_file_path``, ``record_no`` and the 26 csvlog
fields as the text found in the file (null for an unquoted empty field, ''
for a quoted one). Both the CSV source and a stored record table give this
shape, so everything downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.functions import columns as C


def filter_database(records: DataFrame, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Keep the target database's records and records without a database.

    Runs before blank cleaning, so '' and space-only database names are dropped.
    """
    return records.filter(C.in_target_database(database))


def blank_to_null(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """In the 17 text fields, empty or space-only values become null; other values stay untrimmed."""
    fields = schemas.TEXT_FIELDS if fields is None else fields
    return records.withColumns({f: C.blank_to_null(f) for f in fields if f in records.columns})


def clean_records(records: DataFrame, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Database filter followed by blank cleaning: the rows a load stages."""
    return blank_to_null(filter_database(records, database))


def cast_failures(records: DataFrame) -> list:
    """Per numeric or time field, a column holding its name when its text does not cast."""
    checked = [n for n in schemas.LOG_FIELD_NAMES if n not in schemas.TEXT_FIELDS]
    return [F.when(C.cast_failed(n), F.lit(n)) for n in checked]


def with_typed_fields(records: DataFrame, flag: str | None = None) -> DataFrame:
    """Cast the 26 text fields to their log types.

    Values that do not cast become null. With ``flag``, a boolean column of that
    name tells whether any value of the record failed to cast.
    """
    out = records
    if flag:
        failures = cast_failures(records)
        out = out.withColumn(flag, F.size(F.array_compact(F.array(*failures))) > 0)
    return out.withColumns({n: C.typed_field(n) for n in schemas.LOG_FIELD_NAMES if n not in schemas.TEXT_FIELDS})


def required_present(records: DataFrame) -> DataFrame:
    """Typed records whose required fields are all present."""
    cond = None
    for f in schemas.REQUIRED_LOG_FIELDS:
        term = F.col(f).isNotNull()
        cond = term if cond is None else cond & term
    return records.filter(cond)


def with_file_order(records: DataFrame, path: str = "log_file_path") -> DataFrame:
    """Add ``file_date``, the date in the record's file name, which orders files for loading."""
    return records.withColumn("file_date", C.file_date(path))


def first_seen(records: DataFrame, count_as: str | None = None) -> DataFrame:
    """One row per record key: the copy from the earliest file (date, then path, then record number).

    Loading files one at a time in date order keeps exactly this copy, because a
    later copy of a stored key is never inserted. The choice is an aggregation
    (``min`` over an ordered struct), so partial aggregation collapses a hot key
    before the shuffle instead of sorting all its copies in one task.
    ``records`` needs ``file_date``, ``log_file_path`` and ``record_no``.
    """
    order = ["file_date", "log_file_path", "record_no"]
    rest = [c for c in records.columns if c not in order and c not in schemas.KEY]
    winner = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    aggs = [winner]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = records.groupBy(*schemas.KEY).agg(*aggs)
    cols = [F.col(k) for k in schemas.KEY] + [F.col(f"_first.{c}").alias(c) for c in order + rest]
    if count_as:
        cols.append(F.col(count_as))
    return grouped.select(*cols)
