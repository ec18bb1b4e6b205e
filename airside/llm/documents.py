"""Document readers and column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    min_by,
    regexp_count,
    struct,
    xxhash64,
)

from airside.functions.columns import ColumnOrName, to_column
from airside.sources.files import resolve_hadoop_path

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

# Ids may be duplicated or null, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ["order", "digest"]
MAX_DOC_ID = 2**63 - 1

SMALL_TABLE_BYTES = 24 * 2**20
BYTES_PER_SMALL_TASK = 2**20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. Small inputs may be a single row group, so they are repartitioned for parallelism."""
    docs = read_corpus_table(spark, data_dir, "documents")
    file_system, path = resolve_hadoop_path(spark, f"{data_dir}/documents.parquet")
    size_bytes = file_system.getContentSummary(path).getLength()
    num_partitions = min(
        size_bytes // BYTES_PER_SMALL_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= SMALL_TABLE_BYTES
        else docs
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(to_column(column).cast("string"), lit("")))


def long_id(name: str = "doc_id") -> Column:
    """Cast an id column to long, keeping its name."""
    return col(name).cast("long").alias(name)


def word_count(column: ColumnOrName = "text") -> Column:
    """Count the whitespace-separated words in the column."""
    return regexp_count(sanitize_text(column), lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``folds`` equals ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns. They are never null, and sort documents by id with null ids last."""
    return [
        coalesce(long_id(), lit(MAX_DOC_ID)).alias("order"),
        xxhash64(sanitize_text()).alias("digest"),
    ]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``DOCUMENT_KEY``, keeping the ``row`` whose fields other than ``text`` sort first as a string.

    Map-side aggregation means each task shuffles only one row per key.
    """
    min_row = min_by("row", col("row").dropFields("text").cast("string"))
    return (
        docs.select(*document_key_columns(), row_struct())
        .groupBy(DOCUMENT_KEY)
        .agg(min_row.alias("row"))
    )


def with_text(row: Column, text: Column, columns: list[str]) -> Column:
    """Replace the text in a document struct, and recompute ``n_chars`` if it is in ``columns``."""
    updated_row = row.withField("text", text)
    if "n_chars" in columns:
        updated_row = updated_row.withField("n_chars", length(text).cast("long"))
    return updated_row
