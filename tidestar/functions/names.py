"""Helpers for column and table identifiers, which may use any case or characters in the source."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

_NAME_PART_PATTERN = r'\[([^]]*)]|"([^"]*)"|`([^`]*)`|([^.]+)'


def quoted(name: str) -> str:
    """Backtick-quote an identifier so Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def normalize_name_case(names: Sequence[str], *, upper: bool = False) -> list[str]:
    """Convert names to lower or upper case. Raises ``ValueError`` if any of the results collide."""
    normalized = [name.upper() if upper else name.lower() for name in names]
    collisions = sorted(
        name for name, count in Counter(normalized).items() if count > 1
    )
    if collisions:
        raise ValueError(f"column names collide when case is ignored: {collisions}")
    return normalized


def split_qualified_name(qualified_name: str) -> list[str]:
    """Split a qualified name such as ``shop.dbo.[order lines]`` into its unquoted parts."""
    return ["".join(part) for part in re.findall(_NAME_PART_PATTERN, qualified_name)]
