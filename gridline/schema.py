"""Declared schemas and keys of the racing warehouse and its landed feeds.

A warehouse is a set of season stores: every table carries ``season`` and an
``id`` that is unique within the table. Foreign keys are declared here so that
merging, auditing and remapping are driven by metadata instead of code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L, I, D, S, B, T = LongType(), IntegerType(), DoubleType(), StringType(), BooleanType(), TimestampNTZType()


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "circuits": _struct(("id", L), ("season", I), ("name", S), ("rotation", D)),
    "drivers": _struct(
        ("id", L), ("season", I), ("name", S), ("broadcast_name", S), ("driver_number", I),
        ("abbrevation", S), ("country", S), ("first_name", S), ("last_name", S),
    ),
    "teams": _struct(("id", L), ("season", I), ("name", S), ("color", S)),
    "sessions": _struct(
        ("id", L), ("season", I), ("event_name", S), ("session_name", S), ("date", T), ("circuit_id", L),
    ),
    "results": _struct(
        ("id", L), ("season", I), ("driver_id", L), ("team_id", L), ("session_id", L), ("position", I),
        ("classified_position", S), ("grid_position", I), ("q1", S), ("q2", S), ("q3", S), ("time", S),
        ("status", S), ("points", D), ("laps", I),
    ),
    "weather": _struct(
        ("id", L), ("season", I), ("timestamp", S), ("air_temp", D), ("humidity", D), ("pressure", D),
        ("rainfall", B), ("track_temp", D), ("wind_direction", I), ("wind_speed", D), ("session_id", L),
    ),
    "laps": _struct(
        ("id", L), ("season", I), ("timestamp", S), ("session_id", L), ("driver_id", L), ("lap_number", I),
        ("lap_time", S), ("stint", I), ("sector1_time", S), ("sector2_time", S), ("sector3_time", S),
        ("sector1_session_time", S), ("sector2_session_time", S), ("sector3_session_time", S),
        ("speed1", D), ("speed2", D), ("speedFL", D), ("speedST", D), ("personal_best", B), ("compound", S),
        ("tyre_life", I), ("fresh_tyre", B), ("lap_start_time", S), ("lap_start_date", T), ("track_status", S),
        ("position", I), ("pit_in_time", S), ("pit_out_time", S),
    ),
    "telemetry": _struct(
        ("id", L), ("season", I), ("driver_ahead", I), ("dist_to_driver_ahead", D), ("time", S), ("date", T),
        ("rpm", D), ("speed", D), ("ngear", I), ("throttle", D), ("brake", B), ("drs", I), ("distance", D),
        ("rel_dist", D), ("status", S), ("X", D), ("Y", D), ("Z", D), ("lap_id", L),
    ),
}

WAREHOUSE_TABLES: tuple[str, ...] = (
    "circuits", "drivers", "teams", "sessions", "results", "weather", "laps", "telemetry",
)

_FEED_KEYS = (("season", I), ("round", I), ("session_num", I), ("seq", L))

FEED_SCHEMAS: dict[str, StructType] = {
    "result_feed": _struct(
        *_FEED_KEYS, ("EventName", S), ("Location", S), ("SessionName", S), ("SessionDate", T), ("Rotation", D),
        ("DriverNumber", S), ("BroadcastName", S), ("Abbreviation", S), ("FullName", S), ("FirstName", S),
        ("LastName", S), ("CountryCode", S), ("TeamName", S), ("TeamColor", S), ("Position", D),
        ("ClassifiedPosition", S), ("GridPosition", D), ("Q1", S), ("Q2", S), ("Q3", S), ("Time", S),
        ("Status", S), ("Points", D), ("Laps", D),
    ),
    "weather_feed": _struct(
        *_FEED_KEYS, ("Time", S), ("AirTemp", D), ("Humidity", D), ("Pressure", D), ("Rainfall", B),
        ("TrackTemp", D), ("WindDirection", I), ("WindSpeed", D),
    ),
    "lap_feed": _struct(
        *_FEED_KEYS, ("DriverNumber", S), ("Time", S), ("LapNumber", D), ("LapTime", S), ("Stint", D),
        ("Sector1Time", S), ("Sector2Time", S), ("Sector3Time", S), ("Sector1SessionTime", S),
        ("Sector2SessionTime", S), ("Sector3SessionTime", S), ("SpeedI1", D), ("SpeedI2", D), ("SpeedFL", D),
        ("SpeedST", D), ("IsPersonalBest", B), ("Compound", S), ("TyreLife", D), ("FreshTyre", B),
        ("LapStartTime", S), ("LapStartDate", T), ("TrackStatus", S), ("Position", D), ("PitInTime", S),
        ("PitOutTime", S),
    ),
    "telemetry_feed": _struct(
        *_FEED_KEYS, ("Driver", S), ("LapNumber", I), ("DriverAhead", S), ("DistanceToDriverAhead", D),
        ("Time", S), ("Date", T), ("RPM", D), ("Speed", D), ("nGear", I), ("Throttle", D), ("Brake", B),
        ("DRS", I), ("Distance", D), ("RelativeDistance", D), ("Status", S), ("X", D), ("Y", D), ("Z", D),
    ),
    "live_feed": _struct(
        *_FEED_KEYS, ("SentAt", T), ("ArrivedAt", T), ("Driver", S), ("LapNumber", I), ("Speed", D),
        ("DriverAhead", S), ("DistanceToDriverAhead", D),
    ),
    "marker_feed": _struct(
        *_FEED_KEYS, ("Kind", S), ("X", D), ("Y", D), ("Number", I), ("Letter", S), ("Angle", D), ("Distance", D),
    ),
}

FEED_TABLES: tuple[str, ...] = ("result_feed", "weather_feed", "lap_feed", "telemetry_feed")


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """How a table takes part in a merge of season stores.

    ``identity`` lists the match tiers of an entity table (tried in order);
    an empty tuple means the table is a fact table and is appended unchanged.
    ``blank_matches`` False makes '' in a key column match nothing, like NULL.
    ``null_safe`` names key columns where NULL equals NULL (a NULL elsewhere never matches).
    """

    name: str
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    identity: tuple[tuple[str, ...], ...] = field(default_factory=tuple)
    blank_matches: bool = True
    null_safe: tuple[str, ...] = field(default_factory=tuple)

    @property
    def is_entity(self) -> bool:
        return bool(self.identity)


WAREHOUSE_SPECS: tuple[TableSpec, ...] = (
    TableSpec("circuits", identity=(("name",),)),
    TableSpec("teams", identity=(("name",),)),
    TableSpec("drivers", identity=(("abbrevation",), ("name", "driver_number")), blank_matches=False),
    TableSpec("sessions", foreign_keys=(ForeignKey("circuit_id", "circuits"),)),
    TableSpec(
        "results",
        foreign_keys=(
            ForeignKey("driver_id", "drivers"),
            ForeignKey("team_id", "teams"),
            ForeignKey("session_id", "sessions"),
        ),
    ),
    TableSpec("weather", foreign_keys=(ForeignKey("session_id", "sessions"),)),
    TableSpec(
        "laps", foreign_keys=(ForeignKey("session_id", "sessions"), ForeignKey("driver_id", "drivers"))
    ),
    TableSpec("telemetry", foreign_keys=(ForeignKey("lap_id", "laps"),)),
)

# Track markers (corners, marshal lights, marshal sectors): points of a circuit's map.
MARKER_SCHEMA = _struct(
    ("id", L), ("season", I), ("circuit_id", L), ("x", D), ("y", D), ("number", I), ("letter", S), ("angle", D),
    ("distance", D),
)
MARKER_TABLES: tuple[str, ...] = ("corners", "marshal_lights", "marshal_sectors")


def marker_spec(name: str) -> TableSpec:
    """A marker table merges on its remapped circuit, number and letter; a NULL letter equals a NULL letter."""
    return TableSpec(
        name,
        foreign_keys=(ForeignKey("circuit_id", "circuits"),),
        identity=(("circuit_id", "number", "letter"),),
        null_safe=("letter",),
    )
