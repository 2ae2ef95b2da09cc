"""The five lookup tables that map trip codes to names."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lookup:
    """A lookup table of codes and text attributes. If ``versioned``, its dimension keeps full history (SCD Type 2)."""

    name: str
    dimension: str
    code: str
    texts: tuple[str, ...]
    versioned: bool = False

    @property
    def schema(self) -> dict[str, str]:
        return {self.code: "bigint"} | dict.fromkeys(self.texts, "string")


ZONES = Lookup(
    "zone_lookups",
    "dim_zone",
    "locationid",
    ("borough", "zone", "service_zone"),
    versioned=True,
)
VENDORS = Lookup(
    "vendor_lookups",
    "dim_vendor",
    "vendorid",
    ("vendor_name", "vendor_full_name", "tpep_provider"),
    versioned=True,
)
RATE_CODES = Lookup(
    "rate_codes",
    "dim_rate_code",
    "ratecodeid",
    ("rate_code_name", "description", "applies_to"),
)
PAYMENT_TYPES = Lookup(
    "payment_types",
    "dim_payment_type",
    "payment_type_id",
    ("payment_type_name", "description"),
)
TRIP_TYPES = Lookup(
    "trip_types",
    "dim_trip_type",
    "trip_type_id",
    ("trip_type_name", "description", "assigned_by"),
)

LOOKUPS = (ZONES, VENDORS, RATE_CODES, PAYMENT_TYPES, TRIP_TYPES)

ZONE_KEYS = {"pulocationid": ZONES, "dolocationid": ZONES}
