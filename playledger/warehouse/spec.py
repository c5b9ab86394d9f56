"""Table schema and layout specifications."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class Field(NamedTuple):
    name: str
    data_type: str = "string"
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """Columns, constraints and physical layout of one table.

    Attributes:
        key: The intended grain. Writes do not enforce it; the key audit reports on it.
        identity: An auto-increment column, populated on write with consecutive values from 0.
        distribute_by: Hash-bucket column. Tables that share it join without a shuffle.
        sort_by: Sort order within each file, which lets filters skip Parquet pages.
        partition_by: A date or timestamp column; each date partition can be read and replaced
            independently.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    identity: str | None = None
    distribute_by: str | None = None
    sort_by: tuple[str, ...] = ()
    partition_by: str | None = None

    def __post_init__(self) -> None:
        referenced_columns = {
            *self.key,
            *self.sort_by,
            self.identity,
            self.distribute_by,
            self.partition_by,
        }
        unknown_columns = sorted(referenced_columns - {None, *self.columns})
        if unknown_columns:
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def input_fields(self) -> list[Field]:
        """The fields that a writer supplies: all except the identity column."""
        return [field for field in self.fields if field.name != self.identity]

    @property
    def input_columns(self) -> list[str]:
        return [field.name for field in self.input_fields]

    @property
    def required_inputs(self) -> list[str]:
        return [field.name for field in self.input_fields if field.required]

    @property
    def time_column(self) -> str | None:
        """The first sort key, if it is a timestamp."""
        leading_sort_fields = self.pick(self.sort_by[:1])
        return next(
            (
                field.name
                for field in leading_sort_fields
                if field.data_type == "timestamp_ntz"
            ),
            None,
        )

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)

    def pick(self, columns: Sequence[str]) -> list[Field]:
        """Return the fields named in ``columns``, for use in defining a derived table."""
        return [self.fields[self.columns.index(name)] for name in columns]

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> TableSpec:
        tuple_attrs = {
            "fields": tuple(Field(*field) for field in data["fields"]),
            "key": tuple(data["key"]),
            "sort_by": tuple(data["sort_by"]),
        }
        return cls(**{**data, **tuple_attrs})
