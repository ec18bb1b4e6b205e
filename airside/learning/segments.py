"""Behavioural segmentation of travellers using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    ceil,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    log1p,
)

from airside.concurrency import run_concurrently
from airside.functions.draws import DEFAULT_SEED
from airside.model import HUB, PERSON_KEY, ROUTE_KEY
from airside.operators.joins import find_hot_keys, lookup
from airside.operators.partitions import Partitioning, estimate_task_count
from airside.reporting import log_metrics
from airside.scratch import stage
from airside.sources.dataset import read_tables
from airside.views import distinct_flights, trips_for_flights

FEATURE_COLUMNS = ["flights", "destinations", "hub_share"]
NEGLIGIBLE_VARIANCE = 1e-12
# A single k-means run often converges to a poor local optimum, so keep the best of several.
RESTARTS = 4
# Centroid initialization ignores weights, so frequent feature vectors are split into points that each carry
# at most this fraction of the total weight.
SHARE_PER_POINT = 1e-4


def segment_travellers(
    spark: SparkSession,
    data_dir: str,
    segments: int = 5,
    hub: str = HUB,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster travellers by flight count, distinct destination count and share of flights using the hub.

    Many travellers have identical features, so k-means runs on the distinct feature vectors weighted by traveller
    count. The objective is unchanged, and the iterations never scan the full traveller table.
    """
    tickets_df, flights_df = read_tables(spark, data_dir, "tickets", "flights")
    person_partitioning = Partitioning.sampled(
        tickets_df, PERSON_KEY, estimate_task_count(tickets_df)
    )
    legs = trips_for_flights(tickets_df, distinct_flights(flights_df, *ROUTE_KEY))
    travellers_df = stage(
        person_partitioning.aggregate(legs, partial(_build_traveller_features, hub=hub))
    )
    feature_counts_df = travellers_df.groupBy(FEATURE_COLUMNS).agg(
        count("*").alias("travellers")
    )
    # Centroid initialization depends on row position, so sort to avoid nondeterministic ordering after the shuffle.
    segmented_df = _cluster(
        stage(
            feature_counts_df.sortWithinPartitions(desc("travellers"), *FEATURE_COLUMNS)
        ),
        segments,
        seed,
    )
    centroid_cols = (
        _weighted_mean(F.col(name)).alias(name) for name in FEATURE_COLUMNS
    )
    for segment in sorted(
        segmented_df.groupBy("segment")
        .agg(F.sum("travellers").alias("size"), *centroid_cols)
        .collect()
    ):
        log_metrics("traveller segment", **segment.asDict())
    return lookup(
        travellers_df,
        segmented_df.select(*FEATURE_COLUMNS, "segment"),
        FEATURE_COLUMNS,
        hot=find_hot_keys(travellers_df, FEATURE_COLUMNS),
    )


def _build_traveller_features(legs: DataFrame, hub: str) -> DataFrame:
    return legs.groupBy(PERSON_KEY).agg(
        count("*").alias("flights"),
        count_distinct("destination_airport").alias("destinations"),
        (count_if(array_contains(array(*ROUTE_KEY), hub)) / count("*")).alias(
            "hub_share"
        ),
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("travellers")) / F.sum("travellers")


def _cluster(feature_counts_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Assign a ``segment`` using weighted k-means, with features scaled to unit variance across all travellers."""
    features = [log1p("flights"), log1p("destinations"), F.col("hub_share")]
    num_points, *variances = feature_counts_df.agg(
        count("*"),
        *(_weighted_mean(col * col) - _weighted_mean(col) ** 2 for col in features)
    ).first()
    if num_points < 2:
        return feature_counts_df.withColumn("segment", lit(0))
    scales = (
        variance**-0.5 if variance > NEGLIGIBLE_VARIANCE else 0.0
        for variance in variances
    )
    scaled_df = feature_counts_df.withColumn(
        "features",
        array_to_vector(array(*(col * scale for col, scale in zip(features, scales)))),
    )
    (total_weight,) = feature_counts_df.agg(F.sum("travellers")).first()
    num_splits = ceil(F.col("travellers") / (total_weight * SHARE_PER_POINT)).cast(
        "int"
    )
    train_df = scaled_df.withColumn(
        "travellers",
        explode(array_repeat(F.col("travellers") / num_splits, num_splits)),
    )
    estimators = (
        KMeans(
            k=num_segments,
            seed=seed + restart,
            weightCol="travellers",
            predictionCol="segment",
        )
        for restart in range(RESTARTS)
    )
    models = run_concurrently(
        feature_counts_df.sparkSession,
        *(partial(estimator.fit, train_df) for estimator in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        scaled_df
    )
