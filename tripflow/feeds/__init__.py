"""Schemas and business rules for the four trip feeds and the five lookup tables."""

from tripflow.feeds.app_platform import FHVHV
from tripflow.feeds.feed import ARRIVAL, DELIVERY_COLUMNS, Feed
from tripflow.feeds.for_hire import FHV
from tripflow.feeds.metered import GREEN, YELLOW

FEEDS = (YELLOW, GREEN, FHV, FHVHV)
METERED_FEEDS = (YELLOW, GREEN)

# Pruning trailing fee and flag columns makes cleaning cheaper when only times, codes, fares and tips are needed.
LEAN_YELLOW = YELLOW.without_details_after("improvement_surcharge")
LEAN_FHVHV = FHVHV.without_details_after("driver_pay")
LEAN_FEEDS = (LEAN_YELLOW, GREEN.without_details_after("trip_type"), FHV, LEAN_FHVHV)

__all__ = [
    "ARRIVAL",
    "DELIVERY_COLUMNS",
    "FEEDS",
    "FHV",
    "FHVHV",
    "GREEN",
    "LEAN_FEEDS",
    "LEAN_FHVHV",
    "LEAN_YELLOW",
    "METERED_FEEDS",
    "YELLOW",
    "Feed",
]
