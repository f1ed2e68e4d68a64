"""Pack many short string columns into one to reduce shuffle size.

Each string column in a shuffled row needs eight bytes for its offset and length and is padded to a multiple of eight
bytes. This overhead is as large as a short string and compresses poorly. Packed values are equal if and only if all
their fields are equal, so they can be used as grouping keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED_COLUMN = "packed_texts"

# A lone escape character encodes null.
_SEPARATOR, _ESCAPE = r"'\u001f'", r"'\u001b'"
_ESCAPED_SEPARATOR = r"'\u001bs'"
_ESCAPED_ESCAPE = r"'\u001bx'"


def pack_columns(df: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    """Replace `string_columns` with a single `PACKED_COLUMN`. Related columns are best listed next to each other."""

    def escape_field(name: str) -> str:
        escaped = f"replace(replace(`{name}`, {_ESCAPE}, {_ESCAPED_ESCAPE}), {_SEPARATOR}, {_ESCAPED_SEPARATOR})"
        return f"coalesce({escaped}, {_ESCAPE})"

    return df.withColumn(
        PACKED_COLUMN,
        F.expr(
            f"concat_ws({', '.join([_SEPARATOR, *map(escape_field, string_columns)])})"
        ),
    ).drop(*string_columns)


def unpack_columns(df: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    """Reverse `pack_columns` byte for byte, even for invalid UTF-8, which `split` would alter."""

    def extract_field(position: int) -> str:
        inner_count, outer_count = (
            (position + 1, -1)
            if position < len(string_columns) / 2
            else (position - len(string_columns), 1)
        )
        return f"substring_index(substring_index({PACKED_COLUMN}, {_SEPARATOR}, {inner_count}), {_SEPARATOR}, {outer_count})"

    def unescape_field(name: str) -> str:
        unescaped = f"replace(replace({name}, {_ESCAPED_SEPARATOR}, {_SEPARATOR}), {_ESCAPED_ESCAPE}, {_ESCAPE})"
        return f"if({name} = {_ESCAPE}, NULL, {unescaped}) AS {name}"

    quoted_names = [f"`{name}`" for name in string_columns]
    other_columns = [f"`{name}`" for name in df.columns if name != PACKED_COLUMN]
    # A generator prevents filters on the fields from being pushed below the shuffle, where each would repack the row.
    stack_expr = f"stack(1, {', '.join(map(extract_field, range(len(string_columns))))}) AS ({', '.join(quoted_names)})"
    return df.selectExpr(*other_columns, stack_expr).selectExpr(
        *other_columns, *map(unescape_field, quoted_names)
    )
