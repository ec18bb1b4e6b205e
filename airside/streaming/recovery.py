"""A warehouse whose quarantined messages can be replayed with a mapping that fixes misspelled payload keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull

from airside.concurrency import run_concurrently
from airside.model import FLIGHTS, PERSON_KEY, TICKETS
from airside.operators.joins import flag_matches
from airside.operators.messages import (
    BRANCHES,
    ENVELOPE_COLUMNS,
    parse_messages,
    get_rejected_messages,
    well_formed_flights,
    well_formed_tickets,
    with_ingest_date,
)
from airside.scratch import cached, stage
from airside.sources.dataset import stream_table
from airside.sources.tables import AppendTable
from airside.streaming.base import QUARANTINE_COLUMNS, AppendOnlyJob

# Maps the payload keys sent by legacy producers to the keys the topic expects.
LEGACY_KEY_RENAMES = {
    "aircraft_ID": "Aircraft_ID",
    "Destination_Airport": "Destination_airport",
    "Departure_Airport": "Departure_airport",
    "passport_no": "Passport_No",
}
QUARANTINE_KEY_COLUMNS = {"message_id": "bigint", "branch": "string"}


class MessageWarehouse(AppendOnlyJob):
    """Appends well-formed flights and tickets to two warehouse tables, and quarantines other messages for replay.

    All tables are plain, append-only Parquet. Entries of ``quarantine`` resolved by a replay are recorded in
    ``released``, and ``outstanding`` returns the rest.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.flights = self.message_table("flights", FLIGHTS.columns, day="ingest_date")
        self.tickets = self.message_table("tickets", TICKETS.columns)
        self.released = AppendTable(
            spark,
            f"{self.folder}/released",
            QUARANTINE_KEY_COLUMNS,
            [*QUARANTINE_KEY_COLUMNS],
        )

    def quarantine_table(self) -> AppendTable:
        """Return a quarantine table with ``publish_time``, so a replay can derive the ingest date without the topic."""
        columns = {**QUARANTINE_COLUMNS, "publish_time": "timestamp_ntz"}
        return AppendTable(
            self.spark, f"{self.folder}/quarantine", columns, [*QUARANTINE_KEY_COLUMNS]
        )

    def process(self, changes: DataFrame) -> None:
        with cached(parse_messages(changes)) as parsed:
            run_concurrently(
                self.spark,
                lambda: self.append(
                    self.flights, with_ingest_date(well_formed_flights(parsed))
                ),
                lambda: self.append(self.tickets, well_formed_tickets(parsed)),
                lambda: self.append(self.quarantine, _get_quarantine_rows(parsed)),
            )

    def outstanding(self) -> DataFrame:
        """Return unresolved quarantine entries with their rejection reason and original payload."""
        return self.quarantine.read().join(
            self.released.read(), [*QUARANTINE_KEY_COLUMNS], "left_anti"
        )

    def replay(self, key_renames: Mapping[str, str]) -> DataFrame:
        """Reparse quarantined messages with ``key_renames`` applied, and store the records that become well-formed.

        Entries are released last and every write skips existing rows, so a replay is idempotent and safe to retry.
        Returns each message's outcome with its recovered values, as now stored in the warehouse.
        """
        quarantined = self.quarantine.read()
        original = parse_messages(
            quarantined.select(*ENVELOPE_COLUMNS, "payload").distinct()
        )
        was_valid_flags = (
            _is_well_formed(kind).alias(f"had_{kind}") for kind in ("flight", "ticket")
        )
        reparsed = parse_messages(
            original.select(*ENVELOPE_COLUMNS, "payload", *was_valid_flags), key_renames
        )
        recovery_flags = {
            f"{kind}_recovered": _is_well_formed(kind) & ~col(f"had_{kind}")
            for kind in ("flight", "ticket")
        }
        replayed = stage(reparsed.withColumns(recovery_flags))
        failures = _get_quarantine_rows(replayed)
        run_concurrently(
            self.spark,
            lambda: self.flights.insert_new(
                with_ingest_date(replayed.filter("flight_recovered"))
            ),
            lambda: self.tickets.insert_new(replayed.filter("ticket_recovered")),
            lambda: self.quarantine.insert_new(
                failures.join(self.outstanding(), "message_id", "left_semi")
            ),
        )
        self.released.insert_new(
            quarantined.select(*QUARANTINE_KEY_COLUMNS).join(
                failures, [*QUARANTINE_KEY_COLUMNS], "left_anti"
            )
        )
        outcomes = flag_matches(
            replayed.select("message_id", *recovery_flags),
            failures,
            "message_id",
            "still_quarantined",
        )
        return self._with_recovered_values(stage(outcomes))

    def _with_recovered_values(self, outcomes: DataFrame) -> DataFrame:
        """Add the recovered values, filtering the warehouse tables to recovered messages before the join."""
        flights = self.flights.read().join(
            outcomes.filter("flight_recovered"), "message_id", "left_semi"
        )
        tickets = self.tickets.read().join(
            outcomes.filter("ticket_recovered"), "message_id", "left_semi"
        )
        return (
            outcomes.join(flights, "message_id", "left")
            .join(
                tickets.withColumnRenamed("flight_id", "booked"), "message_id", "left"
            )
            .withColumn("flight_id", coalesce("flight_id", "booked"))
            .select(*outcomes.columns, *FLIGHTS.columns, *PERSON_KEY, "seat_no")
        )


def _is_well_formed(kind: str) -> Column:
    return col(f"is_{kind}") & isnull(f"{kind}_fault")


def _get_quarantine_rows(parsed: DataFrame) -> DataFrame:
    return get_rejected_messages(parsed, BRANCHES, keyed=False, carry=["publish_time"])


def replay_stored_quarantine(
    spark: SparkSession, folder: str, renamings: str | None = None
) -> DataFrame:
    """Replay the quarantine in a ``MessageWarehouse`` folder, with ``renamings`` given as ``old=New,other=Other``."""
    key_renames = (
        dict(pair.split("=") for pair in renamings.split(","))
        if renamings
        else LEGACY_KEY_RENAMES
    )
    return MessageWarehouse(spark, folder).replay(key_renames)


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    renamings: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the topic into the warehouse, then recover messages quarantined only for misspelled keys."""
    job = MessageWarehouse(spark, folder)
    job.drain(stream_table(spark, data_dir, "messages"))
    return replay_stored_quarantine(spark, job.folder, renamings)
