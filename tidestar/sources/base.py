"""The interface that loaders use to read tables from a source system."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidestar.functions.names import split_qualified_name
from tidestar.tables import Partitioning


@dataclass(frozen=True)
class SourceTable:
    """A table to load, defined by its name, primary key and target partitioning.

    ``source_name`` is the name in the source system and defaults to ``name``. For a qualified
    ``name`` such as ``dbo.sales``, that default stays qualified and the target uses the last part.
    """

    name: str
    key: str
    partitioning: Partitioning | None = None
    source_name: str = ""

    def __post_init__(self):
        if not self.name or not self.key:
            raise ValueError("a source table needs a name and a key")
        object.__setattr__(self, "key", self.key.lower())
        object.__setattr__(self, "source_name", self.source_name or self.name)
        object.__setattr__(self, "name", split_qualified_name(self.name)[-1])


class Source(ABC):
    """A source of named tables whose rows have an update timestamp. Column names are lowercased."""

    @abstractmethod
    def read(self, table: SourceTable, after: datetime | None = None) -> DataFrame:
        """Read all rows, or only those updated strictly after the ``after`` watermark.

        The source is responsible for applying the filter.
        """

    def declared_schema(self, table: SourceTable) -> StructType | None:
        """Return the table's schema from the source catalog, or None if there is no catalog."""
        return None
