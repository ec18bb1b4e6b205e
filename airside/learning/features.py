"""Time-based train/test split and flight features shared by the models."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, weekday

from airside.functions.clock import timestamp_literal, extract_date
from airside.model import ROUTE_KEY

DEFAULT_CUTOFF = "2025-02-15"
NUM_HASH_FEATURES = 2**14
FLIGHT_CATEGORIES = [*ROUTE_KEY, "airline_name", "model_id", "weekday"]


def departs_before(cutoff: str) -> Column:
    """Return true for departures before the cutoff (training period) and false for those in the test period."""
    return col("departure_time") < timestamp_literal(cutoff)


def with_features(flights_df: DataFrame, **extra_features: Column) -> DataFrame:
    """Add a ``features`` vector of airports, airline, aircraft model, weekday and any extra features.

    Extra features may be numeric or categorical. Feature hashing needs no vocabulary, so the model size stays
    fixed as the fleet grows, and null or unseen values need no special handling.
    """
    enriched_df = flights_df.withColumns(
        {
            "weekday": weekday(extract_date("departure_time")).cast("string"),
            **extra_features,
        }
    )
    hasher = FeatureHasher(
        inputCols=[*FLIGHT_CATEGORIES, *extra_features],
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    return hasher.transform(enriched_df)
