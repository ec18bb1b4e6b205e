"""Data quality audits against the declared column constraints, primary keys and foreign keys.

Each audit writes its violations to a table at ``output`` and returns summary counts. The counts are computed
from the saved violations, so the expensive part of an audit runs only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    inline,
    isnull,
    lit,
    size,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from airside.functions.columns import all_not_null, as_json
from airside.model import AIRPORTS, ENTITIES, FLIGHTS, PEOPLE, TICKETS, ForeignKey
from airside.operators.constraints import broken_rules, column_rules
from airside.operators.joins import labels, union_all
from airside.operators.partitions import Partitioning, estimate_task_count
from airside.scratch import new_scratch_path, stage
from airside.sources.dataset import read_table
from airside.sources.outputs import save_report
from airside.views import LARGE_AIRPORT, known_airports

LARGE_ENTITIES = (FLIGHTS, TICKETS, PEOPLE)
REFERENCE_KEY = ["reference", "key"]


def check_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count violations of each required-value, length and type rule in the large tables.

    Every invalid row is quarantined with the list of rules it violates.
    """
    invalid_dfs, total_dfs = [], []
    for entity in LARGE_ENTITIES:
        df = read_table(spark, data_dir, entity.name)
        rules, table_name = column_rules(df, entity), lit(entity.name).alias(
            "table_name"
        )
        flagged = df.select(
            table_name,
            broken_rules(rules).alias("reasons"),
            as_json(*df.columns).alias("record"),
        )
        invalid_dfs.append(flagged.filter(size("reasons") > 0))
        total = df.agg(table_name, count("*").alias("rows_checked"))
        total_dfs.append(
            total.withColumn("label", explode(lit([rule.label for rule in rules])))
        )

    quarantine = save_report(
        union_all(invalid_dfs), output or new_scratch_path(spark, "column-faults")
    )
    violations = quarantine.select("table_name", explode("reasons").alias("label"))
    violation_counts = violations.groupBy("table_name", "label").count()
    return (
        union_all(total_dfs)
        .join(violation_counts, ["table_name", "label"], "left")
        .select(
            "table_name",
            substring_index("label", ":", 1).alias("column_name"),
            substring_index("label", ":", -1).alias("rule"),
            zeroifnull("count").alias("violations"),
            "rows_checked",
        )
    )


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Return each duplicate non-null key as JSON, with its total (``rows``) and distinct (``variants``) row counts."""
    variant_counts = df.filter(all_not_null(*key)).groupBy(df.columns).count()
    key_counts = variant_counts.groupBy(key).agg(
        F.sum("count").alias("rows"), count("*").alias("variants")
    )
    return key_counts.filter(col("rows") > 1).select(
        as_json(*key).alias("key"), "rows", "variants"
    )


def check_primary_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each table's null, duplicate and conflicting primary keys, and write out the duplicates.

    A duplicate key is harmless if its rows are identical and conflicting if they differ. ``surplus_rows`` is
    the number of rows a uniqueness constraint would reject.
    """
    keyed_tables = {
        name: (df, ENTITIES[name].key)
        for name, df in _read_entity_tables(spark, data_dir).items()
    }
    keyed_tables["airport_codes"] = (
        read_table(spark, data_dir, "airport_codes").filter(
            col("airport_type") == LARGE_AIRPORT
        ),
        ["iata_code"],
    )
    duplicate_dfs, key_flag_dfs = [], []
    for name, (df, key) in keyed_tables.items():
        table_name = lit(name).alias("table_name")
        duplicate_dfs.append(repeated_keys(df, key).select(table_name, "*"))
        key_flag_dfs.append(df.select(table_name, all_not_null(*key).alias("has_key")))

    duplicates = save_report(
        union_all(duplicate_dfs), output or new_scratch_path(spark, "repeated-keys")
    )
    metrics = {
        "row_count": count("has_key"),
        "null_key_rows": count_if(~col("has_key")),
        "distinct_keys": count_if("has_key") - zeroifnull(F.sum(col("rows") - 1)),
        "repeated_keys": count("rows"),
        "conflicting_keys": count_if(col("variants") > 1),
        "surplus_rows": zeroifnull(F.sum(col("rows") - 1)),
    }
    combined = union_all(
        [labels(spark, "table_name", keyed_tables), *key_flag_dfs, duplicates]
    )
    return combined.groupBy("table_name").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count and quarantine orphan rows for each of the nine foreign keys.

    A row with a null in the foreign key passes. Any parent row can match, even if it is invalid itself. Each table is
    scanned once to count its rows and again to partition them by key for the join with the parent. The number of
    keys per task is bounded.
    """
    tables = _read_entity_tables(spark, data_dir)
    parents = tables | {
        AIRPORTS.name: known_airports(read_table(spark, data_dir, "airport_codes"))
    }
    reference_names = []
    reference_dfs = []
    orphan_dfs = []
    for table, df in tables.items():
        foreign_keys = {
            f"{table}.{key.name}": key for key in ENTITIES[table].foreign_keys
        }
        reference_names += foreign_keys
        if foreign_keys:
            reference_dfs.append(
                df.select(
                    _explode_references(
                        {name: key.columns for name, key in foreign_keys.items()}
                    )
                )
            )
            orphan_dfs.append(_find_orphans(df, foreign_keys, parents))

    orphans = stage(union_all(orphan_dfs))
    save_report(orphans.drop("key"), output or new_scratch_path(spark, "orphans"))
    partitioning = Partitioning.sampled(
        orphans, REFERENCE_KEY, estimate_task_count(orphans)
    )
    missing_keys = partitioning.aggregate(
        orphans, lambda df: df.groupBy(REFERENCE_KEY).count()
    )
    null_flags = union_all(reference_dfs).select(
        "reference", exists("key", isnull).alias("has_null")
    )
    return (
        union_all(
            [
                labels(spark, "reference", reference_names),
                null_flags,
                missing_keys.drop("key"),
            ]
        )
        .groupBy("reference")
        .agg(
            count("has_null").alias("child_rows"),
            count_if("has_null").alias("null_rows"),
            zeroifnull(F.sum("count")).alias("orphan_rows"),
            count("count").alias("orphan_keys"),
        )
    )


def _explode_references(columns_by_reference: Mapping[str, Sequence[str]]) -> Column:
    """Generate one row per named ``reference``, with its column values in the ``key`` array."""
    entries = (
        struct(lit(name).alias("reference"), array(*key).alias("key"))
        for name, key in columns_by_reference.items()
    )
    return inline(array(*entries))


def _find_orphans(
    df: DataFrame,
    foreign_keys: Mapping[str, ForeignKey],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each orphan row as a JSON ``record``, once per ``reference`` whose ``key`` has no nulls and no parent."""
    reference_expr = _explode_references(
        {name: key.columns for name, key in foreign_keys.items()}
    )
    child_references = df.select(
        reference_expr, struct(*df.columns).alias("row")
    ).filter(~exists("key", isnull))
    parent_keys = union_all(
        parents[key.parent.name].select(_explode_references({name: key.parent.key}))
        for name, key in foreign_keys.items()
    )
    num_tasks = estimate_task_count(
        *(
            table
            for key in foreign_keys.values()
            for table in (df, parents[key.parent.name])
        )
    )
    partitioning = Partitioning.sampled(
        union_all([child_references, parent_keys]), REFERENCE_KEY, num_tasks
    )
    distinct_parent_keys = partitioning.aggregate(
        parent_keys, lambda keys_df: keys_df.distinct()
    ).hint("shuffle_hash")
    orphans = partitioning.lookup(
        partitioning.deal(child_references), distinct_parent_keys, "left_anti"
    ).select(*REFERENCE_KEY, "row.*")
    key_json_exprs = (
        when(col("reference") == name, as_json(*key.columns))
        for name, key in foreign_keys.items()
    )
    record = as_json(*df.columns).alias("record")
    return orphans.select(
        *REFERENCE_KEY, coalesce(*key_json_exprs).alias("missing_key"), record
    )


def _read_entity_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read every entity table except airports, for which the dataset has only the raw code list."""
    return {
        name: read_table(spark, data_dir, name)
        for name in ENTITIES
        if name != AIRPORTS.name
    }
