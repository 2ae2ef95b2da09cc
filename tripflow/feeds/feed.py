"""Declarative feed definition that drives ingestion, cleaning, fact tables and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from tripflow.feeds.lookups import Lookup
from tripflow.functions.keys import surrogate_key
from tripflow.functions.times import to_utc_ntz
from tripflow.operators.checks import Check, not_null, unique
from tripflow.operators.labels import LabelColumn, is_rejected

ARRIVAL = "ingestion_at"
DELIVERY_COLUMNS = {"source_file": "string", ARRIVAL: "timestamp"}


class DerivedColumn(NamedTuple):
    """A computed silver column, defined by its data type and a SQL expression over raw columns."""

    type: str
    value: str


@dataclass(frozen=True, eq=False, repr=False)
class Feed:
    """Schema, keys and business rules for one type of trip record.

    Attributes:
        name: Prefix of the feed's file names and suffix of its table names.
        raw_schema: Raw file columns and their SQL types, in order. All are nullable.
        pickup, dropoff: The two event-time columns.
        key: The natural key used to deduplicate trips. It always includes the pickup time,
            so a trip never moves to another month.
        id_column: The silver surrogate key column, a hash of the key columns in order.
        labellings: The label columns. Trips with a rejecting label are excluded from silver.
        silver_columns: Silver columns after the ID: raw, derived and label columns, and the ingestion time.
        derived: Derived column definitions, by name.
        column_checks: Data quality checks on silver, in addition to the unique and not-null checks on the ID.
        foreign_keys: Maps silver code columns to the lookup tables they reference.
        common_columns: The feed's columns for ``operator`` and, where reported, ``miles``, ``fare`` and ``tip``.
        defaults: SQL values that replace nulls in raw columns.
        hashed_as: Maps key columns to the derived columns that replace them in the ID hash.
        earliest_arrival: Initial high-water mark, used while silver is empty.
    """

    name: str
    raw_schema: Mapping[str, str]
    pickup: str
    dropoff: str
    key: tuple[str, ...]
    id_column: str
    labellings: tuple[LabelColumn, ...]
    silver_columns: tuple[str, ...]
    derived: Mapping[str, DerivedColumn]
    column_checks: tuple[Check, ...]
    foreign_keys: Mapping[str, Lookup]
    common_columns: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    hashed_as: Mapping[str, str] = field(default_factory=dict)
    earliest_arrival: datetime | None = None

    def __repr__(self) -> str:
        return f"Feed({self.name})"

    @property
    def bronze_schema(self) -> dict[str, str]:
        return {**self.raw_schema, **DELIVERY_COLUMNS}

    @property
    def silver_schema(self) -> dict[str, str]:
        types = {
            name: "timestamp_ntz" if dtype == "timestamp" else dtype
            for name, dtype in self.raw_schema.items()
        }
        types |= {name: derived.type for name, derived in self.derived.items()}
        types |= {
            label_column.column: "string" for label_column in self.labellings
        } | DELIVERY_COLUMNS
        return {self.id_column: "string"} | {
            name: types[name] for name in self.silver_columns
        }

    @property
    def sort_key(self) -> list[str]:
        """The key columns with pickup time first, since it alone distinguishes most trips."""
        return [self.pickup, *(column for column in self.key if column != self.pickup)]

    @property
    def details(self) -> list[str]:
        """The non-key raw columns, which can differ between duplicates of a trip."""
        return [column for column in self.raw_schema if column not in self.key]

    @property
    def checks(self) -> tuple[Check, ...]:
        return (unique(self.id_column), not_null(self.id_column), *self.column_checks)

    @property
    def is_rejected(self) -> str:
        """SQL predicate that matches labelled trips excluded from silver."""
        return is_rejected(self.labellings)

    @property
    def trip_id(self) -> str:
        """The surrogate key as SQL over raw columns. Adding zero normalizes -0.0 to 0.0 so equal keys hash the same."""
        columns = [self.hashed_as.get(column, column) for column in self.key]
        return surrogate_key(
            *(
                (
                    f"{name} + 0D"
                    if self.raw_schema.get(name) == "double"
                    else self.silver_value(name)
                )
                for name in columns
            )
        )

    def without_details_after(self, column: str) -> Feed:
        """Return a copy of the feed without the non-key columns after ``column``. No query or rule may use them.

        Deduplication breaks ties in column order, so the dropped columns never affect the values of earlier
        ones. Spark can't infer that, and would read, sort and shuffle them just for tie-breaking.
        """
        dropped_columns = self.details[self.details.index(column) + 1 :]
        return replace(
            self,
            raw_schema={
                name: dtype
                for name, dtype in self.raw_schema.items()
                if name not in dropped_columns
            },
            silver_columns=tuple(
                name for name in self.silver_columns if name not in dropped_columns
            ),
        )

    def silver_value(self, column: str) -> str:
        """Return the SQL expression that computes a silver column from a labelled bronze row."""
        if column == self.id_column:
            return self.trip_id
        if column in self.derived:
            return self.derived[column].value
        if column in self.defaults:
            return f"coalesce({column}, {self.defaults[column]})"
        return (
            to_utc_ntz(column) if self.raw_schema.get(column) == "timestamp" else column
        )
