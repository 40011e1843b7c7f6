"""Per-city (``City``) and per-build (``Settings``) configuration."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

# Air-quality parameter codes (PM2.5, ozone) and the sample durations that report a daily AQI.
AIR_DURATIONS = {
    "88101": ("24 HOUR", "24-HR BLK AVG"),
    "44201": ("8-HR RUN AVG BEGIN HOUR",),
}

# Maps lowercase ticket statuses from the request layers to normalized statuses.
REQUEST_STATUSES = {
    "closed": "Closed",
    "solved": "Closed",
    "open": "Open",
    "new": "Open",
    "pending": "Open",
    "in progress": "Open",
}

# LIKE patterns that map lowercase graffiti resolutions to categories. The first match wins.
RESOLUTION_RULES = (
    ("%cleaned by contractor%", "Cleaned by contractor"),
    ("%cleaned by pbot%", "Cleaned by PBOT"),
    ("%cleaned by property owner%", "Cleaned by property owner"),
    ("%referred%", "Referred to another agency"),
    ("open%", "Open / pending"),
    ("pending%", "Open / pending"),
    ("%solved%", "Solved (other)"),
)

# Rider-facing names for GTFS route types 0 to 7.
TRANSIT_MODES = (
    "MAX Light Rail",
    "Subway",
    "WES Commuter Rail",
    "Bus",
    "Ferry",
    "Streetcar",
    "Aerial Tram",
    "Funicular",
)


@dataclass(frozen=True)
class City:
    """Configuration specific to a metro area. All ranges are inclusive."""

    time_zone: str = "America/Los_Angeles"
    longitudes: Sequence[float] = (-124.0, -122.0)
    latitudes: Sequence[float] = (45.0, 46.0)
    air_state: str = "41"
    air_counties: Sequence[str] = ("051", "067", "005")
    air_years: Sequence[int] = (2019, 2024)
    air_durations: Mapping[str, Sequence[str]] = field(
        default_factory=AIR_DURATIONS.copy
    )
    weather_start: date = date(1938, 4, 1)
    request_statuses: Mapping[str, str] = field(default_factory=REQUEST_STATUSES.copy)
    resolution_rules: Sequence[Sequence[str]] = RESOLUTION_RULES
    transit_modes: Sequence[str] = TRANSIT_MODES
    # Publisher, coverage, license and url for each raw table, where known.
    attributions: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @classmethod
    def from_toml(cls, path: str) -> "City":
        """Load a city from a TOML file keyed by field name. Missing keys use their defaults.

        ``request_statuses`` is merged with the defaults, so the file only needs new statuses.
        """
        with open(path, "rb") as file:
            config = tomllib.load(file)
        raw_statuses = config.pop("request_statuses", {})
        status_overrides = {
            key.strip().lower(): status for key, status in raw_statuses.items()
        }
        return cls(**config, request_statuses=REQUEST_STATUSES | status_overrides)


@dataclass(frozen=True)
class Settings:
    """Configuration for a single build.

    Attributes:
        city: The metro area that the feeds describe.
        built_at: When the feeds were landed; naive values are treated as UTC. Results depend
            on this rather than the system clock, so reruns are deterministic. Scheduled builds
            pass their own timestamp.
        output_dir: The warehouse directory. If unset, tables are written to the application's
            directory under ``spark.checkpoint.dir``, and stateful jobs start with empty state.
        strict: Fail on values that would otherwise be quarantined.
        stream_batches: Approximate number of micro-batches used to process a stream's backlog.
    """

    city: City = field(default_factory=City)
    built_at: datetime = datetime(2026, 10, 21, 14, 30, tzinfo=UTC)
    output_dir: str | None = None
    strict: bool = False
    stream_batches: int = 3

    @property
    def built_at_utc(self) -> datetime:
        """The build time as a naive datetime in UTC."""
        if self.built_at.tzinfo is None:
            return self.built_at
        return self.built_at.astimezone(UTC).replace(tzinfo=None)

    @property
    def built_at_local(self) -> datetime:
        """The build time as a naive datetime in the city's time zone."""
        instant = self.built_at_utc.replace(tzinfo=UTC)
        return instant.astimezone(ZoneInfo(self.city.time_zone)).replace(tzinfo=None)


DEFAULTS = Settings()
