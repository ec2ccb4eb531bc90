"""String expressions for id hashing, year extraction, lookups and null token handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    create_map,
    lit,
    lower,
    nullif,
    split,
    substring,
    try_element_at,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column

# Warehouse ids are a base-31 polynomial hash over code points, modulo 2^32. A null name hashes as "0".
_ID_BASE = 31
_ID_MODULUS = 2**32
MISSING_NAME_ID = ord("0")


def name_id(name: ColumnOrName) -> Column:
    """Hash a name to a case-insensitive, unsigned 32-bit id. Collisions are possible."""
    hash_value = aggregate(
        split(lower(as_column(name)), ""),
        lit(0).cast("long"),
        lambda acc, char: (acc * _ID_BASE + F.ascii(char)) % _ID_MODULUS,
    )
    return coalesce(hash_value, lit(MISSING_NAME_ID))


def leading_year(date_text: ColumnOrName) -> Column:
    """Extract the year from ``2014``, ``2014-06`` or ``2014-06-30``; null unless it starts with four ASCII digits."""
    date_text = as_column(date_text)
    return when(
        date_text.rlike(r"\A[0-9]{4}"), substring(date_text, 1, 4).try_cast("int")
    )


def null_if_token(text: ColumnOrName, tokens: Sequence[str]) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    text = as_column(text)
    return when(~text.isin(*tokens), text) if tokens else text


def map_values(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Recode values using a fixed mapping. Unmapped values become null."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), as_column(column))


def index_of(text: ColumnOrName, choices: Sequence[str]) -> Column:
    """Return the 0-based index of ``text`` in a short list of ``choices``, or null if it is not found."""
    position = array_position(lit(list(choices)).cast("array<string>"), as_column(text))
    return (nullif(position, lit(0)) - 1).cast("int")
