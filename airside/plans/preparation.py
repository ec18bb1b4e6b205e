"""Jobs that prepare the raw airport, runway and country files for import into the store.

Each job replaces its previous output and returns the rows read back from it. Text values pass through
unchanged, and deduplicating codes is left to the import.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from airside.operators.joins import lookup
from airside.reporting import log_metrics
from airside.sources.csv_files import LATIN_1, read_csv, write_csv
from airside.views import large_airports, site_runway_counts

UNKNOWN_TIMEZONE = "TBD"

# Raw files may use the headers of public airport lists; map those to the dataset's column names.
CODE_COLUMN_RENAMES = {"type": "airport_type", "name": "airport_name"}
SITE_COLUMN_RENAMES = {"id": "site_id"}


def count_runways(codes: DataFrame, sites: DataFrame, runways: DataFrame) -> DataFrame:
    """Return each large airport's ``runway_count``, one row per site matching its ``iata_code`` (null if none)."""
    return lookup(
        large_airports(codes).select("iata_code"),
        site_runway_counts(sites, runways),
        "iata_code",
        "left",
    )


def to_airport_schema(df: DataFrame) -> DataFrame:
    """Map raw airport code rows with a ``runway_count`` column to the airport table schema."""
    return df.select(
        col("iata_code").alias("airport_code"),
        "airport_name",
        col("iso_country").alias("country"),
        "runway_count",
        lit(UNKNOWN_TIMEZONE).alias("timezone"),
    )


def write_large_airports(spark: SparkSession, codes_csv: str, target: str) -> DataFrame:
    """Filter the raw code file to large airports with a valid code and write the result."""
    airports = large_airports(_read_raw_codes(spark, codes_csv))
    return write_csv(
        airports.select("airport_type", "airport_name", "iso_country", "iata_code"),
        target,
    )


def write_runway_counts(
    spark: SparkSession, codes_csv: str, sites_csv: str, runways_csv: str, target: str
) -> DataFrame:
    """Write the runway count of each large airport and log the non-null count of each column."""
    counts = write_csv(
        count_runways(*_read_raw_files(spark, codes_csv, sites_csv, runways_csv)),
        target,
    )
    non_null_counts = counts.agg(
        *(count(name).alias(name) for name in counts.columns)
    ).first()
    log_metrics("non-null values in the runway counts", **non_null_counts.asDict())
    return counts


def write_airports(
    spark: SparkSession, codes_csv: str, sites_csv: str, runways_csv: str, target: str
) -> DataFrame:
    """Build the airport file from the three raw files, joining each large airport to all runway counts for its code."""
    codes, sites, runways = _read_raw_files(spark, codes_csv, sites_csv, runways_csv)
    airports_with_counts = lookup(
        large_airports(codes), count_runways(codes, sites, runways), "iata_code"
    )
    return write_csv(to_airport_schema(airports_with_counts), target)


def write_countries(spark: SparkSession, countries_csv: str, target: str) -> DataFrame:
    """Convert the raw Latin-1 country file to a UTF-8 file of three-letter codes and names."""
    countries = read_csv(spark, countries_csv, encoding=LATIN_1)
    return write_csv(
        countries.filter(isnotnull("iso3")).select("iso3", "country"), target
    )


def _read_raw_codes(spark: SparkSession, codes_csv: str) -> DataFrame:
    return read_csv(spark, codes_csv).withColumnsRenamed(CODE_COLUMN_RENAMES)


def _read_raw_files(
    spark: SparkSession, codes_csv: str, sites_csv: str, runways_csv: str
) -> list[DataFrame]:
    """Read the raw files, casting site IDs to decimal because some tools export nullable integers like ``7.0``."""
    sites = read_csv(spark, sites_csv).withColumnsRenamed(SITE_COLUMN_RENAMES)
    runways = read_csv(spark, runways_csv)
    return [
        _read_raw_codes(spark, codes_csv),
        sites.withColumn("site_id", col("site_id").try_cast("decimal(20,0)")),
        runways.withColumn("airport_ref", col("airport_ref").try_cast("decimal(20,0)")),
    ]
