"""Seat adjacency reports: travel companions and contact tracing.

The holding flight concentrates a large share of all tickets on a few hundred seats, so enumerating its adjacent
passenger pairs would be quadratic in the table size. Both jobs avoid that enumeration.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    zeroifnull,
)

from airside.concurrency import run_concurrently
from airside.functions.columns import all_not_null
from airside.model import PERSON_KEY, TICKET_KEY
from airside.operators.graphs import iterate_until_converged
from airside.operators.joins import lookup, union_all
from airside.operators.partitions import Partitioning, estimate_task_count
from airside.scratch import stage
from airside.sources.dataset import read_table, read_tables
from airside.views import TIME_COLUMNS, flown_flights, distinct_persons

SEAT_KEY = ["flight_id", "seat_no"]
COMPANION_KEY = ["passport_b", "citizenship_b"]
HOT_SEAT_THRESHOLD = 8
# A section is 2**6 consecutive seats, so any subset of its seats fits in a 64-bit mask.
SECTION_KEY = ["flight_id", "section"]
SECTION_BITS = 6


def _explode_seat_offsets(*offsets: int, seat: str = "seat_no") -> Column:
    """Explode a seat into the seat numbers at the given offsets from it."""
    return explode(array(*(col(seat).cast("long") + offset for offset in offsets)))


def _seat_bitmask(seat: Column) -> Column:
    """Return a single-bit mask for the seat's position within its section."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(seat, 2**SECTION_BITS).cast("int")
    )


def travel_companions(
    spark: SparkSession, data_dir: str, crowd: int = HOT_SEAT_THRESHOLD
) -> DataFrame:
    """Find passenger pairs who sat in adjacent seats on at least two flights.

    Adjacent pairs are enumerated directly unless both seats are hot (more than ``crowd`` holders). Those are
    deferred, and only matter if the pair is also adjacent on another flight: either directly, so only that pair is
    looked up, or in hot seats again, so it is found by joining on both seats. ``crowd`` never changes the result.

    Most flights have no hot seats. Their tickets and their adjacent pairs are each shuffled once.
    """
    raw_tickets = read_table(spark, data_dir, "tickets")
    tickets = raw_tickets.filter(all_not_null(*TICKET_KEY))
    num_tasks = estimate_task_count(raw_tickets)
    by_flight, by_person = run_concurrently(
        spark,
        lambda: Partitioning.sampled(tickets, ["flight_id"], num_tasks),
        lambda: Partitioning.sampled(tickets, PERSON_KEY, num_tasks),
    )
    distinct_tickets = by_flight.stage(_flag_skewed_flights(tickets, by_flight, crowd))
    skewed_tickets = stage(distinct_tickets.filter("busy").select(TICKET_KEY))
    seats = stage(
        _flag_deferred_seats(skewed_tickets, crowd, by_flight.hot, by_person.hot)
    )
    deferred_seats = seats.filter("hidden")

    adjacencies = by_person.new_stage()
    direct_dfs = [
        _find_unskewed_adjacencies(distinct_tickets.filter(~col("busy")), by_flight),
        _find_direct_adjacencies(seats, by_flight.hot),
    ]
    direct_pairs = adjacencies.add(
        by_person.deal(union_all(map(_normalize_pair_order, direct_dfs)), COMPANION_KEY)
    )
    candidate_pairs = stage(
        _filter_deferred_candidates(direct_pairs, deferred_seats, by_person)
    )
    deferred_dfs = [
        _find_deferred_adjacencies(candidate_pairs, deferred_seats),
        _find_repeated_deferred_adjacencies(deferred_seats),
    ]
    adjacencies.add(
        by_person.deal(
            union_all(map(_normalize_pair_order, deferred_dfs)), COMPANION_KEY
        )
    )
    return (
        adjacencies.read()
        .groupBy(*by_person.columns, *COMPANION_KEY)
        .agg(count_distinct("flight_id").alias("flights"))
        .filter(col("flights") >= 2)
        .select(*PERSON_KEY, *COMPANION_KEY, "flights")
        .withColumnsRenamed(
            {"passport_no": "passport_a", "citizenship": "citizenship_a"}
        )
    )


def _normalize_pair_order(meetings: DataFrame) -> DataFrame:
    """Order each pair canonically, with the smaller key as the person and the larger as the companion."""
    min_person = least("holder.person", "other.person")
    max_person = greatest("holder.person", "other.person")
    key_cols = (
        person[name] for person in (min_person, max_person) for name in PERSON_KEY
    )
    return meetings.select(*key_cols, "flight_id").toDF(
        *PERSON_KEY, *COMPANION_KEY, "flight_id"
    )


def _flag_skewed_flights(
    tickets: DataFrame, by_flight: Partitioning, crowd: int
) -> DataFrame:
    """Deduplicate tickets and set ``busy`` where the flight has a hot seat or is salted across several tasks."""
    holder_count = count("*").over(Window.partitionBy(*by_flight.columns, "seat_no"))
    is_skewed = by_flight.is_hot | (
        F.max("holders").over(Window.partitionBy(by_flight.columns)) > crowd
    )
    return (
        by_flight.deal(tickets)
        .distinct()
        .withColumn("holders", holder_count)
        .withColumn("busy", is_skewed)
        .drop("holders")
    )


def _find_unskewed_adjacencies(
    tickets: DataFrame, by_flight: Partitioning
) -> DataFrame:
    """Find the ``holder`` and ``other`` pairs in adjacent seats on unskewed flights."""
    next_seat_window = (
        Window.partitionBy(by_flight.columns)
        .orderBy(col("seat_no").cast("long"))
        .rangeBetween(1, 1)
    )
    seats = tickets.withColumn("holder", struct(struct(*PERSON_KEY).alias("person")))
    with_neighbours = seats.withColumn(
        "others", collect_list("holder").over(next_seat_window)
    )
    return with_neighbours.select(
        "holder", explode("others").alias("other"), "flight_id"
    ).filter("holder != other")


def _filter_deferred_candidates(
    direct_pairs: DataFrame, deferred_seats: DataFrame, by_person: Partitioning
) -> DataFrame:
    """Return the direct pairs that may also be adjacent in deferred seats, as ``holder`` and ``other``.

    As in a Bloom filter, each passenger's deferred seats are hashed into one 64-bit mask, and the adjacent seats into
    another. One neighbour's seat mask always intersects the other's adjacency mask, and false positives are rare.
    """
    seat_hash = F.hash("flight_id").cast("long") + col("seat_no")
    mask_aggs = bit_or(_seat_bitmask(seat_hash)).alias("own"), bit_or(
        _seat_bitmask(seat_hash - 1).bitwiseOR(_seat_bitmask(seat_hash + 1))
    ).alias("beside")
    seats = deferred_seats.select("holder.person.*", "holder.held", *SEAT_KEY)
    masks = stage(
        by_person.aggregate(
            seats, lambda df: df.groupBy(*PERSON_KEY, "held").agg(*mask_aggs)
        )
    )
    holder = struct("held", struct(*PERSON_KEY).alias("person"))
    with_first_mask = (
        by_person.lookup(direct_pairs, masks)
        .select(*COMPANION_KEY, holder, "beside")
        .toDF(*PERSON_KEY, "other", "beside")
    )
    with_both_masks = by_person.lookup(
        by_person.deal(with_first_mask), masks.drop("beside")
    )
    return with_both_masks.filter(col("own").bitwiseAND(col("beside")) != 0).select(
        holder.alias("holder"), "other"
    )


def _flag_deferred_seats(
    distinct_tickets: DataFrame,
    crowd: int,
    hot_flights: list[int],
    hot_persons: list[int],
) -> DataFrame:
    """Return each distinct ticket's seat and ``holder``, setting ``hidden`` to defer pair enumeration for hot seats.

    A passenger's seats are not deferred if self-joining their hot seats would cost more than enumerating their
    neighbours. The ``holder`` struct sorts by the number of deferred seats.
    """
    hot_seats = stage(
        distinct_tickets.groupBy(SEAT_KEY)
        .agg(count("*").alias("holders"))
        .filter(col("holders") > crowd)
    )
    with_holder_counts = lookup(
        distinct_tickets, hot_seats, SEAT_KEY, "left", hot_flights, hot_by=["flight_id"]
    )
    is_hot_seat = isnotnull("holders")
    deferred_persons = (
        with_holder_counts.filter(is_hot_seat)
        .groupBy(PERSON_KEY)
        .agg(
            count("*").alias("held"),
            F.sum("holders").alias("neighbours"),
            (F.min("flight_id") != F.max("flight_id")).alias("on_several"),
        )
        .filter(~col("on_several") | (col("held") * col("held") <= col("neighbours")))
    )
    holder = struct(
        zeroifnull("held").alias("held"), struct(*PERSON_KEY).alias("person")
    )
    is_deferred = is_hot_seat & isnotnull("held")
    flagged = lookup(
        with_holder_counts, stage(deferred_persons), PERSON_KEY, "left", hot_persons
    )
    return flagged.select(
        *SEAT_KEY, holder.alias("holder"), is_deferred.alias("hidden"), "on_several"
    )


def _find_direct_adjacencies(seats: DataFrame, hot_flights: list[int]) -> DataFrame:
    """Find the ``holder`` and ``other`` pairs in adjacent seats where at least one seat is not deferred."""
    adjacent_seats = seats.filter(~col("hidden")).select(
        "flight_id",
        _explode_seat_offsets(-1, 1).alias("seat_no"),
        col("seat_no").alias("own"),
        col("holder").alias("other"),
    )
    dedup_condition = col("hidden") | (col("own") < col("seat_no"))
    pairs = lookup(
        seats, adjacent_seats, SEAT_KEY, hot=hot_flights, hot_by=["flight_id"]
    )
    return pairs.filter(dedup_condition & (col("holder") != col("other"))).select(
        "holder", "other", "flight_id"
    )


def _find_deferred_adjacencies(
    pairs: DataFrame, deferred_seats: DataFrame
) -> DataFrame:
    """Find each pair's adjacencies in deferred seats, probing from the passenger who has fewer of those seats."""
    ordered_pairs = pairs.select(
        least("holder", "other").alias("holder"),
        greatest("holder", "other").alias("other"),
    )
    with_seats = lookup(
        ordered_pairs.filter(col("holder.held") > 0).distinct(),
        deferred_seats,
        "holder",
    )
    adjacent_seats = with_seats.select(
        "holder", "other", "flight_id", _explode_seat_offsets(-1, 1).alias("seat_no")
    )
    return lookup(
        adjacent_seats,
        deferred_seats.withColumnRenamed("holder", "other"),
        ["other", *SEAT_KEY],
        "left_semi",
    ).drop("seat_no")


def _find_repeated_deferred_adjacencies(deferred_seats: DataFrame) -> DataFrame:
    """Find the pairs adjacent in deferred seats on two flights by joining on both seats."""
    seats = deferred_seats.filter("on_several").select("holder", *SEAT_KEY)
    seat_pairs = seats.join(
        seats.toDF("holder", "flight_2", "seat_2"), "holder"
    ).filter("flight_id < flight_2")
    adjacent_seats = seat_pairs.withColumn(
        "seat_no", _explode_seat_offsets(-1, 1)
    ).withColumn("seat_2", _explode_seat_offsets(-1, 1, seat="seat_2"))
    # Spark underestimates the self-join's fan-out, so force a sort-merge join to prevent a broadcast.
    pairs = seat_pairs.join(
        adjacent_seats.withColumnRenamed("holder", "other").hint("merge"),
        [*SEAT_KEY, "flight_2", "seat_2"],
    )
    flight_ids = explode(array("flight_id", "flight_2")).alias("flight_id")
    return pairs.filter(col("holder") < col("other")).select(
        "holder", "other", flight_ids
    )


def contact_tracing(
    spark: SparkSession, data_dir: str, airline: str = "Velmora Skyways"
) -> DataFrame:
    """Trace exposure from one airline's staff through shared and adjacent seats, forward in time.

    Returns each exposed person with the earliest arrival that exposed them. Each iteration propagates from newly
    contagious seats to the holders of the same and adjacent seats, never from person to person. A seat
    becomes contagious only once.
    """
    staff, tickets, flights = read_tables(
        spark, data_dir, "staff", "tickets", "flights"
    )
    tracer = _ContactTracer(
        tickets.filter(all_not_null(*TICKET_KEY)),
        flown_flights(flights),
        estimate_task_count(tickets, staff),
    )
    # Sources have a null exposure time, which sorts before every timestamp.
    null_time = lit(None).cast("timestamp_ntz")
    seed_exposure = struct(null_time.alias("exposed_at"), lit("").alias("flight_id"))
    sources = distinct_persons(staff.filter(col("airline_name") == airline))
    iterate_until_converged(
        tracer.expose(
            sources.withColumns({"exposure": seed_exposure, "formerly": null_time})
        ),
        tracer.spread,
    )
    return (
        tracer.exposed()
        .select(*PERSON_KEY, "exposure.*")
        .filter(isnotnull("exposed_at"))
    )


class _ContactTracer:
    """Traversal state: tickets partitioned once by section and once by person, plus visited seats and exposures.

    Each iteration scans this state in place, and shuffles and writes only its delta. A ticket therefore propagates
    exposure at most once from holder to seat and once from seat to holder, regardless of the iteration count.
    """

    def __init__(self, tickets: DataFrame, flights: DataFrame, num_tasks: int):
        self._by_section = by_section = Partitioning.sampled(
            tickets, SECTION_KEY, num_tasks, hot_by=["flight_id"]
        )
        self._by_person = by_person = Partitioning.sampled(
            tickets, PERSON_KEY, num_tasks
        )
        self._reached = by_section.new_stage()
        self._exposures = by_person.unsalted().new_stage()
        self._seating = by_section.stage(by_section.deal(_with_section(tickets)))
        flown_sections = lookup(
            self._seating.select(by_section.columns).distinct(), flights, "flight_id"
        )
        sections = self._reached.add(
            flown_sections.select(
                *by_section.columns, *TIME_COLUMNS, lit(0).cast("long").alias("seats")
            )
        )
        tickets_with_times = self._seating.join(
            sections.hint("shuffle_hash"), by_section.columns
        )
        self._itineraries = by_person.stage(
            by_person.deal(tickets_with_times.select(*TICKET_KEY, "departure_time"))
        )

    def expose(self, new_exposures: DataFrame) -> DataFrame:
        """Record new exposures and return ``around`` seat masks for flights from the new exposure to the previous one."""
        departure = col("departure_time")
        outside_window = (departure < col("exposure.exposed_at")) | (
            departure >= col("formerly")
        )
        trips = self._by_person.lookup(
            self._itineraries, self._exposures.add(new_exposures).hint("shuffle_hash")
        )
        contact_seats = trips.filter(~outside_window.eqNullSafe(True)).select(
            "flight_id", _explode_seat_offsets(-1, 0, 1).alias("seat_no")
        )
        seat_mask = bit_or(_seat_bitmask(col("seat_no")))
        return (
            _with_section(contact_seats)
            .groupBy(SECTION_KEY)
            .agg(seat_mask.alias("around"), lit(True).alias("changed"))
        )

    def spread(self, frontier: DataFrame) -> DataFrame:
        """Propagate exposure to the holders of unvisited frontier seats, unless they were exposed earlier."""
        section_cols = self._by_section.columns
        unvisited_mask = bit_or("around").bitwiseAND(bitwise_not(bit_or("seats")))
        newly_visited = self._reached.add(
            self._reached.read()
            .join(self._by_section.copy(frontier).hint("shuffle_hash"), section_cols)
            .groupBy(*section_cols, *TIME_COLUMNS)
            .agg(unvisited_mask.alias("seats"))
            .filter(col("seats") != 0)
        )
        contacts = (
            self._seating.join(newly_visited.hint("shuffle_hash"), section_cols)
            .filter(col("seats").bitwiseAND(_seat_bitmask(col("seat_no"))) != 0)
            .select(
                *PERSON_KEY,
                struct(col("arrival_time").alias("exposed_at"), "flight_id").alias(
                    "exposure"
                )
            )
        )
        exposure_updates = (
            self._by_person.aggregate(contacts, _get_earliest_exposures)
            .hint("shuffle_hash")
            .join(
                self._exposures.read().select(
                    *PERSON_KEY, col("exposure").alias("known")
                ),
                PERSON_KEY,
                "left",
            )
            .groupBy(PERSON_KEY)
            .agg(F.min("exposure").alias("exposure"), F.min("known").alias("known"))
            .filter(isnull("known") | (col("exposure") < col("known")))
        )
        return self.expose(
            exposure_updates.select(
                *PERSON_KEY, "exposure", col("known.exposed_at").alias("formerly")
            )
        )

    def exposed(self) -> DataFrame:
        """Return the earliest ``exposure`` recorded so far for each person."""
        return _get_earliest_exposures(self._exposures.read())


def _with_section(seats: DataFrame) -> DataFrame:
    return seats.withColumn(
        "section", shiftright(col("seat_no").cast("long"), SECTION_BITS)
    )


def _get_earliest_exposures(exposures: DataFrame) -> DataFrame:
    return exposures.groupBy(PERSON_KEY).agg(F.min("exposure").alias("exposure"))
