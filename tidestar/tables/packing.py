"""Compact binary encoding of hash keys to reduce shuffle size.

Shuffle compression cannot shrink hex strings, and composite keys duplicate keys already in the row.
Packing reduces a fact row's keys from 640 characters to 165 bytes. The encoding is lossless: values
that are not hex digests keep their original bytes, and a leading tag byte identifies the format.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidestar.functions.names import quoted

_DIGEST = "X'00'"
_TEXT = "X'01'"
_AS_ITS_PARTS = "X''"
_KEY_LENGTH = 64


@dataclass(frozen=True)
class Packing:
    """Binary encoding for hash key columns.

    ``keys`` maps each key column to the component keys concatenated to form it, if any.
    """

    keys: Mapping[str, tuple[str, ...]]

    @property
    def text_bytes(self) -> int:
        """The unpacked size of one row's keys, in bytes."""
        return sum(
            _KEY_LENGTH * (len(components) or 1) for components in self.keys.values()
        )

    def within(self, schema: StructType) -> "Packing":
        """Return a packing restricted to the keys that are string columns in ``schema``."""
        string_columns = {
            field.name for field in schema if field.dataType == StringType()
        }
        return Packing(
            {
                key: components
                for key, components in self.keys.items()
                if key in string_columns
            }
        )

    def packed(self, columns: Sequence[str]) -> list[Column]:
        """Return the columns with their keys packed. To join on a composite key, pack it separately."""

        def pack(name: str) -> str:
            column = quoted(name)
            can_round_trip = (
                f"octet_length({column}) % 2 = 0 AND {column} = lower({column})"
            )
            digest = f"IF({can_round_trip}, concat({_DIGEST}, unhex({column})), NULL)"
            encoded = f"coalesce({digest}, concat({_TEXT}, binary({column})))"
            components = ", ".join(map(quoted, self._parts(name, columns)))
            return (
                f"IF({column} = concat({components}), {_AS_ITS_PARTS}, {encoded})"
                if components
                else encoded
            )

        return [
            F.expr(pack(name)).alias(name) if name in self.keys else F.col(quoted(name))
            for name in columns
        ]

    def unpacked(
        self, columns: Sequence[str], struct: str | None = None
    ) -> list[Column]:
        """Restore the columns passed to ``packed``, reading them as fields of ``struct`` if given."""
        prefix = f"{quoted(struct)}." if struct else ""

        def unpack(name: str) -> str:
            column = prefix + quoted(name)
            if name not in self.keys:
                return column
            payload = f"substr({column}, 2)"
            decoded = f"IF(startswith({column}, {_DIGEST}), lower(hex({payload})), string({payload}))"
            components = ", ".join(map(unpack, self._parts(name, columns)))
            # Unlike IF branches, elt arguments benefit from subexpression elimination across columns.
            elt_index = f"IF({column} = {_AS_ITS_PARTS}, 1, 2)"
            return (
                f"elt({elt_index}, concat({components}), {decoded})"
                if components
                else decoded
            )

        return [F.expr(unpack(name)).alias(name) for name in columns]

    def _parts(self, key: str, columns: Sequence[str]) -> tuple[str, ...]:
        components = self.keys[key]
        return (
            components
            if all(name in columns and name in self.keys for name in components)
            else ()
        )


NO_PACKING = Packing({})
