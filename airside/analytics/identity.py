"""Entity resolution for passport records that belong to the same individual."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    length,
    lit,
    struct,
    when,
)

from airside.functions.columns import all_of, all_not_null
from airside.functions.text import normalize_name
from airside.model import PEOPLE, PERSON_KEY
from airside.operators.graphs import connected_components
from airside.operators.joins import lookup
from airside.operators.similarity import find_similar_pairs
from airside.scratch import stage
from airside.sources.dataset import read_table
from airside.views import distinct_persons


def _all_non_empty(*columns: str) -> Column:
    return all_of(length(name) > 0 for name in columns)


def duplicate_people(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find passport pairs with the same citizenship and birth date whose names are within ``max_edits`` edits.

    Names are deduplicated before fuzzy matching and joined back to passports afterwards to avoid repeat comparisons.
    """
    people = read_table(spark, data_dir, "people").filter(
        _all_non_empty(*PEOPLE.columns)
    )
    blocking_key = ["citizenship", "dob"]
    full_name = concat(
        normalize_name("first_name"), lit(" "), normalize_name("last_name")
    )
    passports = stage(
        people.select(*blocking_key, full_name.alias("text"), "passport_no").distinct()
    )
    name_counts = passports.groupBy(*blocking_key, "text").count()
    exact_matches = name_counts.filter(col("count") > 1).select(
        *blocking_key, "text", "text", lit(0)
    )
    matches = find_similar_pairs(
        name_counts.drop("count"), blocking_key, max_edits
    ).union(exact_matches)
    for side in ("a", "b"):
        matches = lookup(
            matches,
            passports.toDF(*blocking_key, f"text_{side}", side),
            [*blocking_key, f"text_{side}"],
        )
    return (
        matches.filter(col("a") != col("b"))
        .groupBy(
            "citizenship",
            least("a", "b").alias("passport_a"),
            greatest("a", "b").alias("passport_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people transitively linked by a shared passport number or by matching names and birth dates.

    Each cluster is identified by its minimum person key. All holders of a passport number form one node, and
    matching rows link only to their group's minimum node, so the edge count never exceeds the row count.
    """
    people = read_table(spark, data_dir, "people").filter(all_not_null(*PERSON_KEY))
    # Empty passport numbers must not link people, so scope those nodes by citizenship.
    scope = when(col("passport_no") == "", col("citizenship")).otherwise("")
    node = struct("passport_no", scope.alias("scope"))
    components = connected_components(
        _build_name_dob_edges(people.withColumn("src", node))
    )

    with_roots = lookup(
        distinct_persons(people).withColumn("node", node), components, "node", "left"
    )
    members = with_roots.select(*PERSON_KEY, coalesce("root", "node").alias("cluster"))
    min_person_key = F.min(struct(*PERSON_KEY))
    clusters = members.groupBy("cluster").agg(
        min_person_key.passport_no.alias("cluster_passport"),
        min_person_key.citizenship.alias("cluster_citizenship"),
        count("*").alias("cluster_size"),
    )
    return lookup(members, clusters, "cluster").drop("cluster")


def _build_name_dob_edges(people: DataFrame) -> DataFrame:
    """Build an edge from each row's ``src`` to the minimum ``src`` among rows with the same names and birth date."""
    name_cols = ["first_name", "last_name"]
    normalized = people.withColumns({name: normalize_name(name) for name in name_cols})
    keyed = normalized.filter(_all_non_empty(*name_cols, "dob")).select(
        struct(*name_cols, "dob").alias("details"), "src"
    )
    groups = keyed.groupBy("details").agg(
        F.min("src").alias("dst"), count("*").alias("rows")
    )
    return lookup(keyed, groups.filter(col("rows") > 1), "details")
