"""Read and write CSV with a header row, quotes escaped by doubling, literal backslashes and untrimmed fields.

Only empty fields are treated as null: ``NA`` is a valid country code and ``None`` a valid surname.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airside.model import to_ddl_schema
from airside.sources.outputs import resolve_latest_run, write_output

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
LATIN_1 = "ISO-8859-1"
CORRUPT_RECORD_COLUMN = "ragged_line"


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    encoding: str = "UTF-8",
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file, a folder of CSV files, or the latest run of a ``write_csv`` output.

    If ``columns`` is given, fields are mapped by position and header names are ignored; otherwise columns are named
    from the header and read as strings. A record with the wrong number of fields raises an error, unless ``columns``
    ends with ``CORRUPT_RECORD_COLUMN``, which then captures it. ``line_breaks`` allows multiline fields but limits
    each file to a single task; disable it to make files splittable.
    """
    mode = "PERMISSIVE" if CORRUPT_RECORD_COLUMN in (columns or ()) else "FAILFAST"
    options = {
        "encoding": encoding,
        "multiLine": line_breaks,
        "mode": mode,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    return spark.read.options(**CSV_OPTIONS, **options).csv(
        resolve_latest_run(spark, path), schema=columns and to_ddl_schema(columns)
    )


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Write a DataFrame as a new run of the CSV output at ``path``, and return the rows read back from it."""
    writer = df.write.options(
        **CSV_OPTIONS, encoding=encoding, emptyValue="", timestampNTZFormat=TIME_FORMAT
    )
    return read_csv(
        df.sparkSession,
        write_output(df.sparkSession, path, writer.csv),
        dict(df.dtypes),
        encoding,
    )
