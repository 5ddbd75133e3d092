"""Building blocks for table schemas: columns, value domains and keys."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Domain:
    """A column's allowed values and the Spark SQL type that stores them."""

    kind: str
    sql_type: str
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return self.kind == "text"


ID = Domain("id", "bigint")
QUANTITY = Domain("quantity", "int")
MONEY = Domain("money", "decimal(10,2)")
SHOE_SIZE = Domain("size", "decimal(3,1)")
DATE = Domain("date", "date")
TIME = Domain("time", "string")
TIMESTAMP = Domain("timestamp", "timestamp_ntz")
SEX = Domain("sex", "string")
STATUS = Domain("status", "string")
TEXT = Domain("text", "string")


def varchar(max_length: int) -> Domain:
    return Domain("text", "string", max_length)


class ReferentialAction(Enum):
    """A foreign key's ON DELETE and ON UPDATE behavior."""

    CASCADE = "follows deletes and key changes"
    RESTRICT = "blocks deletes, follows key changes"
    NO_ACTION = "blocks deletes and key changes"


@dataclass(frozen=True)
class Field:
    """A column definition. If `parent` is set, it is a foreign key to that table's primary key."""

    name: str
    domain: Domain = ID
    nullable: bool = False
    default: str | None = None
    parent: str | None = None
    action: ReferentialAction = ReferentialAction.CASCADE

    @property
    def pins(self) -> bool:
        """Whether this foreign key blocks updates to the parent row's primary key."""
        return self.action is ReferentialAction.NO_ACTION


@dataclass(frozen=True)
class Table:
    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    unique_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{field.name} {field.domain.sql_type}" for field in self.fields
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def id_column(self) -> str:
        """The primary key column. Tables referenced by foreign keys never have a composite key."""
        (column,) = self.primary_key
        return column

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


Schema = Mapping[str, Table]
Tables = Mapping[str, DataFrame]


def build_schema(*tables: Table) -> Schema:
    return {table.name: table for table in tables}


def get_parent_tables(schema: Schema) -> dict[str, set[str]]:
    return {
        name: {key.parent for key in table.foreign_keys}
        for name, table in schema.items()
    }
