"""Row hashes that can be summed into checksums independent of row order and file layout."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tarnhouse.functions.names import named

WORD_BITS = 60
_WORD_DIGITS = WORD_BITS // 4


def row_hash(fields: Sequence[StructField]) -> Column:
    """Return a fast 64-bit hash of the given columns' values and null flags."""
    values = [_to_hashable(field) for field in fields]
    return F.xxhash64(*values, *[value.isNull() for value in values])


def digest_word(hex_digest: Column, index: int = 0) -> Column:
    """Return the digest's 60-bit word (15 hex digits) at `index` as a non-negative BIGINT."""
    digits = F.substring(hex_digest, index * _WORD_DIGITS + 1, _WORD_DIGITS)
    return F.conv(digits, 16, 10).cast("bigint")


def hash_sum(hashes: Column) -> Column:
    """Return the exact sum of up to 2^47 BIGINT hashes as a decimal.

    Summing each 16-bit chunk separately avoids slow per-row decimal arithmetic.
    """
    total = F.sum(F.shiftright(hashes, 48)).cast("decimal(32, 0)")
    for shift in (32, 16, 0):
        total = total * 2**16 + F.sum(F.shiftright(hashes, shift).bitwiseAND(0xFFFF))
    return total


def _to_hashable(field: StructField) -> Column:
    # Spark cannot hash map types at any nesting depth.
    contains_map = "map<" in field.dataType.simpleString()
    return F.to_json(named(field.name)) if contains_map else named(field.name)
