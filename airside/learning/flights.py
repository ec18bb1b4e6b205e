"""Per-flight predictions. Each model is trained on flights before a cutoff and evaluated on the rest."""

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    greatest,
    hour,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from airside.functions.clock import extract_date
from airside.functions.columns import all_not_null
from airside.learning.features import DEFAULT_CUTOFF, departs_before, with_features
from airside.operators.joins import lookup
from airside.reporting import log_metrics
from airside.scratch import new_scratch_path, stage
from airside.sources.dataset import read_tables
from airside.views import (
    normalized_status,
    read_fleet,
    with_aircraft,
    with_passenger_counts,
)

# L2 regularization strength in units of training rows, so its effect decreases as the training set grows.
PRIOR_WEIGHT = 10.0
MAX_ITERATIONS = 100
TOLERANCE = 1e-4

DAYS_PER_DECADE = 3652.5
TYPICAL_AGE_DECADES = 1.5


def predict_disruption(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    model_dir: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the probability of cancellation or delay for each flight on or after the cutoff.

    Trains a logistic regression on airports, airline, aircraft model, weekday, hour and aircraft age.
    """
    flights_df, aircraft_df = read_tables(spark, data_dir, "flights", "aircraft")
    valid_df = flights_df.filter(
        all_not_null("flight_status", "departure_time")
    ).distinct()
    age_decades = (
        date_diff(extract_date("departure_time"), "manufactured_date") / DAYS_PER_DECADE
    )
    features_df = with_features(
        stage(lookup(valid_df, aircraft_df, "aircraft_id", "left")),
        time_of_day=(hour("departure_time") - 12) / 12,
        aircraft_age=when(age_decades >= 0, age_decades - TYPICAL_AGE_DECADES),
    ).withColumn(
        "label", normalized_status().isin("cancelled", "delayed").cast("double")
    )
    train_df = features_df.filter(departs_before(cutoff))
    test_df = features_df.filter(~departs_before(cutoff))

    train_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if 0 < positive_count < train_count:
        model = _fit_and_save(
            LogisticRegression(**_get_solver_params(train_count, max_iterations)),
            train_df,
            model_dir,
        )
        test_df = model.transform(test_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        test_df = test_df.withColumn(
            "probability", lit((positive_count + 1) / (train_count + 2))
        )
    scored_df = stage(test_df.select("flight_id", "label", "probability"))

    test_count, positive_rate, mean_probability = scored_df.agg(
        count("*"), avg("label"), avg("probability")
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored_df
        )
        if test_count
        else None
    )
    log_metrics(
        "disruption model",
        flights=test_count,
        disrupted_share=positive_rate,
        mean_probability=mean_probability,
        area_under_roc=auc,
    )
    return scored_df.select(
        "flight_id", (col("label") > 0).alias("disrupted"), "probability"
    )


def predict_flight_passengers(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    model_dir: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the passenger count for each flight on or after the cutoff.

    Trains a ridge regression to predict the load factor, using Huber loss for robustness to flights with inflated
    ticket counts. Missing seat counts are imputed with the median passenger count of the training flights.
    """
    flights_df, tickets_df = read_tables(spark, data_dir, "flights", "tickets")
    valid_df = flights_df.filter(isnotnull("departure_time")).distinct()
    enriched_df = stage(
        with_aircraft(
            with_passenger_counts(valid_df, tickets_df), read_fleet(spark, data_dir)
        )
    )
    is_train = departs_before(cutoff)
    train_count, median_passengers = (
        enriched_df.filter(is_train)
        .agg(count("*"), percentile_approx("passengers", 0.5))
        .first()
    )

    seats = greatest(coalesce("seats_qty", lit(median_passengers)), lit(0))
    load_factor = col("passengers") / seats
    features_df = with_features(enriched_df, status=normalized_status())
    train_df = features_df.filter(is_train & (seats > 0)).withColumn(
        "label", load_factor
    )
    test_df = features_df.filter(~is_train)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        test_df = test_df.withColumn("prediction", lit(max_label or 0.0))
    else:
        estimator = LinearRegression(
            loss="huber", **_get_solver_params(train_count, max_iterations)
        )
        test_df = _fit_and_save(estimator, train_df, model_dir).transform(test_df)
    predicted_passengers = seats * greatest("prediction", lit(0.0))
    scored_df = stage(
        test_df.select(
            "flight_id", "passengers", predicted_passengers.alias("predicted")
        )
    )

    metrics_df = scored_df.agg(
        count("*").alias("flights"),
        avg(F.abs(col("passengers") - col("predicted"))).alias("mean_absolute_error"),
        avg(F.abs(col("passengers") - lit(median_passengers))).alias(
            "error_of_the_median"
        ),
    )
    log_metrics("passenger model", **metrics_df.first().asDict())
    return scored_df


def _fit_and_save(
    estimator: Estimator, train_df: DataFrame, model_dir: str | None
) -> Model:
    """Fit and save a model, then return the reloaded copy.

    That copy is what downstream consumers would load, and it has no training summary to serialize into each task.
    """
    model = estimator.fit(train_df)
    path = model_dir or new_scratch_path(train_df.sparkSession, "model")
    iterations = model.summary.totalIterations
    log_metrics(
        "model fitted",
        folder=path,
        iterations=iterations,
        converged=iterations < estimator.getMaxIter(),
    )
    model.save(path)
    return type(model).load(path)


def _get_solver_params(train_count: int, max_iterations: int) -> dict[str, object]:
    """Return solver parameters. Standardization is disabled so that regularization shrinks rare categories most."""
    reg_param = PRIOR_WEIGHT / train_count
    return {
        "regParam": reg_param,
        "standardization": False,
        "maxIter": max_iterations,
        "tol": TOLERANCE,
    }
