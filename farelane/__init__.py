"""Load, clean and analyse taxi trip records with Apache Spark."""

from farelane.plans.trips import clean, typed_trips, with_features
from farelane.schema import TRIP_SCHEMA
from farelane.session import build_session

__all__ = [
    "TRIP_SCHEMA",
    "build_session",
    "clean",
    "typed_trips",
    "with_features",
]
