"""The eight entities of the airport system: their columns, length limits, primary keys and foreign keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field

HUB = "SYD"

# Maximum characters per string and digits per integer, unless an entity overrides the limit.
DEFAULT_LIMITS = {"string": 255, "int": 10}

PERSON_KEY = ["passport_no", "citizenship"]
TICKET_KEY = ["passport_no", "citizenship", "seat_no", "flight_id"]
ROUTE_KEY = ["departure_airport", "destination_airport"]


@dataclass(frozen=True)
class ForeignKey:
    """Columns that must match the primary key of a row in ``parent``, unless any of them is null."""

    name: str
    columns: list[str]
    parent: "Entity"


@dataclass(frozen=True)
class Entity:
    """A table schema with a unique, non-null primary key."""

    name: str
    noun: str
    columns: Mapping[str, str]
    key: list[str]
    limits: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    def limit(self, column: str) -> int:
        """Return a column's maximum length: characters for a string, digits for an integer."""
        return self.limits.get(column, DEFAULT_LIMITS[self.columns[column]])


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _single_column_foreign_key(column: str, parent: Entity) -> ForeignKey:
    return ForeignKey(column, [column], parent)


AIRLINES = Entity(
    name="airlines",
    noun="airline",
    columns={"airline_name": "string", "aircraft_count": "int"},
    key=["airline_name"],
)

AIRPLANE_MODELS = Entity(
    name="airplane_models",
    noun="model",
    columns={
        "model_id": "string",
        "iata_code": "string",
        "seats_qty": "int",
        "crew_seats_qty": "int",
    },
    key=["model_id"],
    limits={"iata_code": 3},
)

AIRCRAFT = Entity(
    name="aircraft",
    noun="aircraft",
    columns={
        "aircraft_id": "string",
        "airline_name": "string",
        "model_id": "string",
        "manufactured_date": "date",
    },
    key=["aircraft_id"],
    foreign_keys=(
        _single_column_foreign_key("airline_name", AIRLINES),
        _single_column_foreign_key("model_id", AIRPLANE_MODELS),
    ),
)

AIRPORTS = Entity(
    name="airports",
    noun="airport",
    columns={
        "airport_code": "string",
        "airport_name": "string",
        "country": "string",
        "runway_count": "int",
        "timezone": "string",
    },
    key=["airport_code"],
    limits={"airport_code": 3, "country": 3, "timezone": 3},
)

FLIGHTS = Entity(
    name="flights",
    noun="flight",
    columns={
        "flight_id": "string",
        "flight_status": "string",
        "aircraft_id": "string",
        "destination_airport": "string",
        "departure_airport": "string",
        "departure_time": "timestamp_ntz",
        "arrival_time": "timestamp_ntz",
    },
    key=["flight_id"],
    limits={"flight_status": 10, "destination_airport": 3, "departure_airport": 3},
    foreign_keys=(
        _single_column_foreign_key("aircraft_id", AIRCRAFT),
        _single_column_foreign_key("destination_airport", AIRPORTS),
        _single_column_foreign_key("departure_airport", AIRPORTS),
    ),
)

PEOPLE = Entity(
    name="people",
    noun="person",
    columns={
        "first_name": "string",
        "last_name": "string",
        "dob": "date",
        "citizenship": "string",
        "passport_no": "string",
    },
    key=PERSON_KEY,
    limits={"citizenship": 3},
)

STAFF = Entity(
    name="staff",
    noun="employee",
    columns={
        "passport_no": "string",
        "citizenship": "string",
        "staff_id": "int",
        "airline_name": "string",
    },
    key=PERSON_KEY,
    limits={"citizenship": 3, "staff_id": 9},
    foreign_keys=(
        ForeignKey("person", PERSON_KEY, PEOPLE),
        _single_column_foreign_key("airline_name", AIRLINES),
    ),
)

TICKETS = Entity(
    name="tickets",
    noun="ticket",
    columns={
        "passport_no": "string",
        "citizenship": "string",
        "seat_no": "int",
        "flight_id": "string",
    },
    key=TICKET_KEY,
    limits={"citizenship": 3},
    foreign_keys=(
        ForeignKey("person", PERSON_KEY, PEOPLE),
        _single_column_foreign_key("flight_id", FLIGHTS),
    ),
)

ENTITIES = {
    entity.name: entity
    for entity in (
        AIRLINES,
        AIRPLANE_MODELS,
        AIRCRAFT,
        AIRPORTS,
        FLIGHTS,
        PEOPLE,
        STAFF,
        TICKETS,
    )
}
