"""Table maintenance jobs: insert, delete, merge and archive.

Every job is idempotent: rerunning it after success or a failure at any point produces the same tables. Jobs
that take a dataset operate on the store at ``store_dir``, whose tables are seeded from the dataset's history.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from airside.concurrency import run_concurrently
from airside.functions.clock import timestamp_literal
from airside.functions.columns import ColumnOrName, all_not_null
from airside.model import AIRCRAFT, ENTITIES, FLIGHTS, TICKET_KEY, TICKETS, Entity
from airside.operators.constraints import ConstraintViolation
from airside.operators.joins import (
    count_rows_by,
    flag_matches,
    find_hot_keys,
    join_null_safe,
    lookup,
    union_all,
)
from airside.operators.loading import load_rows
from airside.operators.messages import complete_tickets, parse_flights, parse_messages
from airside.reporting import log_metrics
from airside.scratch import new_scratch_path, stage
from airside.sources.dataset import read_tables
from airside.sources.store import Store


def insert_into(
    store: Store,
    entity: Entity,
    df: DataFrame,
    prefer: Sequence[ColumnOrName] = (),
    parents: Mapping[str, DataFrame] | None = None,
) -> dict[str, int]:
    """Insert rows via ``load_rows`` and return the row count per outcome. The input may omit columns."""
    outcomes = load_rows(store, entity, df, prefer, parents)
    counts = dict(outcomes.groupBy("outcome").sum("copies").collect())
    log_metrics(f"insert into {entity.name}", **counts)
    return counts


def delete_from(
    store: Store,
    entity: Entity,
    condition: str,
    parameters: Mapping[str, object] | None = None,
    children: Mapping[str, DataFrame] | None = None,
    all_or_none: bool = False,
) -> dict[str, int]:
    """Delete the rows matching a SQL condition, except those still referenced by a foreign key.

    References are checked in the store and in any external ``children`` tables, using only their foreign key columns.
    Deletes do not cascade. Returns the ``deleted`` and ``protected`` row counts. With ``all_or_none``, raises
    ``ConstraintViolation`` and deletes nothing if any matching row is referenced.
    """
    table = store.table(entity)
    df = table.read()
    query = f"SELECT * FROM {{rows}} AS {entity.name} WHERE {condition.replace('{', '{{').replace('}', '}}')}"
    matched = store.spark.sql(query, parameters and dict(parameters), rows=df)
    candidates = matched.select(*entity.columns, lit(False).alias("protected"))
    for child in ENTITIES.values():
        for foreign_key in (key for key in child.foreign_keys if key.parent is entity):
            sources = [
                store.table(child).read(),
                *([children[child.name]] if child.name in (children or {}) else []),
            ]
            referenced_keys = union_all(
                source.select(foreign_key.columns) for source in sources
            ).toDF(*entity.key)
            candidates = flag_matches(candidates, referenced_keys, entity.key, "in_use")
            candidates = candidates.withColumn(
                "protected", col("protected") | col("in_use")
            ).drop("in_use")
    candidates = stage(candidates)
    counts = candidates.agg(
        count_if(~col("protected")).alias("deleted"),
        count_if("protected").alias("protected"),
    )
    counts = counts.first().asDict()
    if all_or_none and counts["protected"]:
        protected_count = counts["protected"]
        raise ConstraintViolation(
            f"Nothing was deleted from {entity.name}: other rows refer to {protected_count} of the chosen"
        )
    if counts["deleted"]:
        table.replace(
            join_null_safe(
                df, candidates.filter(~col("protected")), [*entity.columns], "left_anti"
            )
        )
    log_metrics(f"delete from {entity.name}", **counts)
    return counts


def move_to_archive(live: Store, archive: Store, cutoff: str) -> None:
    """Move flights that arrived before the cutoff, and their tickets, from the live store to the archive.

    Rows are first inserted into the archive (parents first) and then deleted from the live store (children first),
    so a failure between any two steps causes no data loss and no orphaned tickets.
    """
    flights = live.table(FLIGHTS)
    tickets = live.table(TICKETS)
    is_old = coalesce(col("arrival_time") < timestamp_literal(cutoff), lit(False))
    live_flights = flights.read()
    live_tickets = tickets.read()
    old_flights = live_flights.filter(is_old)
    archive.table(FLIGHTS).insert_new(old_flights)
    hot_keys = find_hot_keys(live_tickets, "flight_id")
    archive.table(TICKETS).insert_new(
        lookup(live_tickets, old_flights, "flight_id", "left_semi", hot_keys)
    )
    tickets.replace(
        lookup(live_tickets, old_flights, "flight_id", "left_anti", hot_keys)
    )
    flights.replace(live_flights.filter(~is_old))


def insert_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert the ID, status and aircraft of each new flight in the topic, using its earliest valid message.

    Returns the flight table with an ``inserted`` flag on the rows added by this run. Rejected rows are quarantined.
    """
    flights, messages, aircraft = read_tables(
        spark, data_dir, "flights", "messages", "aircraft"
    )
    store = Store(spark, store_dir or new_scratch_path(spark, "store"))
    table = store.start_from(FLIGHTS, flights)
    before = table.read()
    incoming = parse_flights(messages).select(
        "flight_id", "flight_status", "aircraft_id", "message_id"
    )
    insert_into(
        store,
        FLIGHTS,
        incoming,
        prefer=["message_id"],
        parents={AIRCRAFT.name: aircraft},
    )
    after = flag_matches(table.read(), before, "flight_id", "was_stored")
    return after.select(*FLIGHTS.columns, (~col("was_stored")).alias("inserted"))


def delete_where(
    spark: SparkSession,
    data_dir: str,
    condition: str = "flight_status = 'Cancelled'",
    store_dir: str | None = None,
) -> DataFrame:
    """Delete the flights that match a condition and have no tickets.

    Returns the flight table with a ``blocked`` flag on matching flights that were kept because tickets reference them.
    """
    flights, tickets = read_tables(spark, data_dir, "flights", "tickets")
    store = Store(spark, store_dir or new_scratch_path(spark, "store"))
    table = store.start_from(FLIGHTS, flights)
    delete_from(store, FLIGHTS, condition, children={TICKETS.name: tickets})
    return table.read().select(
        *FLIGHTS.columns, expr(condition).eqNullSafe(True).alias("blocked")
    )


def merge_new_tickets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert tickets from the topic that are not yet stored, and return reconciliation counts per flight."""
    tickets, messages = read_tables(spark, data_dir, "tickets", "messages")
    store = Store(spark, store_dir or new_scratch_path(spark, "store"))
    parsed_tickets = complete_tickets(parse_messages(messages))
    table, incoming = run_concurrently(
        spark,
        lambda: store.start_from(TICKETS, tickets.filter(all_not_null(*TICKET_KEY))),
        lambda: stage(
            parsed_tickets.groupBy(TICKET_KEY).agg(
                F.min("message_id").alias("first_message_id")
            )
        ),
    )
    before = table.read()
    inserted = table.insert_new(incoming)
    after = table.read()
    counts = count_rows_by(
        "flight_id",
        stored_before=before,
        offered=incoming,
        inserted=inserted,
        stored_after=after,
    )
    skipped = (col("offered") - col("inserted")).alias("skipped")
    return counts.select(
        "flight_id", "stored_before", skipped, "inserted", "stored_after"
    )


def archive_old_flights(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-02-01",
    store_dir: str | None = None,
) -> DataFrame:
    """Move old flights and their tickets to the ``archive`` subfolder; return per-flight row counts for both stores."""
    live = _seed_store(
        spark, store_dir, *read_tables(spark, data_dir, "flights", "tickets")
    )
    archive = Store(spark, f"{live.root}/archive")
    move_to_archive(live, archive, cutoff)

    def count_store_rows(location: str, store: Store) -> DataFrame:
        flights = store.table(FLIGHTS).read()
        tickets = store.table(TICKETS).read()
        counts = count_rows_by("flight_id", flight_rows=flights, ticket_rows=tickets)
        return counts.select(lit(location).alias("location"), "*")

    return union_all(
        [count_store_rows("live", live), count_store_rows("archive", archive)]
    )


def _seed_store(
    spark: SparkSession, store_dir: str | None, flights: DataFrame, tickets: DataFrame
) -> Store:
    store = Store(spark, store_dir or new_scratch_path(spark, "store"))
    run_concurrently(
        spark,
        lambda: store.start_from(FLIGHTS, flights),
        lambda: store.start_from(TICKETS, tickets),
    )
    return store
