"""Read manually maintained lookup tables, each stored as a UTF-8 CSV file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds.lookups import Lookup
from tripflow.sources.files import escape_glob
from tripflow.sources.tables import schema_to_ddl

# Quoted fields may span lines and escape quotes by doubling them. Whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_lookup_path(folder: str, lookup: Lookup) -> str:
    return f"{folder}/{lookup.name}.csv"


def read_lookup(spark: SparkSession, folder: str, lookup: Lookup) -> DataFrame:
    """Read a lookup CSV with its declared schema. Only empty strings become null; ``N/A`` is a regular value.

    A mismatched header or malformed row fails the read, because a skipped row would be treated as a deleted code.
    """
    reader = spark.read.schema(schema_to_ddl(lookup.schema)).options(
        **CSV_OPTIONS, enforceSchema="false", mode="FAILFAST"
    )
    return reader.csv(escape_glob(get_lookup_path(folder, lookup)))
