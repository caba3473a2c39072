"""Export of settlement results as header CSV files for spreadsheet users.

One folder per year and period. Fields holding the separator or quotes are
quoted, quotes doubled; NULL is an empty field and the empty string a
quoted empty field (Spark's defaults), so both survive a round trip. Blanks around names are
kept (Spark trims them on write by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# When reading, an unquoted empty field is handed over as the null marker and
# a quoted empty field as the empty string; the marker must differ from the
# empty string, or quoted empty names would come back as NULL.
# Names can hold line breaks, so a row can span lines.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}


def write_csv(df: DataFrame, path: str, by: tuple[str, ...] = ("year", "period")) -> None:
    """Write ``df`` as header CSV, one folder per value of ``by``, replacing those folders."""
    from duesledger.plans.storage import write_partitions

    write_partitions(df, path, by=by, fmt="csv", **CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema."""
    from duesledger.plans.storage import read_partitions

    return read_partitions(spark, path, schema, fmt="csv", **READ_OPTIONS)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two results hold the same multiset of rows (NULLs equal)."""
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()
