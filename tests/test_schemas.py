"""Tests for which source types can be safely cast to a column's declared type."""

import pytest
from pyspark.sql.types import DataType

from tarnhouse.schemas import can_safely_cast


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("offered", "declared", "accepted"),
    [
        ("INT", "BIGINT", True),
        ("BIGINT", "INT", False),
        ("INT", "DOUBLE", True),
        ("BIGINT", "DOUBLE", False),
        ("VOID", "DATE", True),
        ("TIMESTAMP", "TIMESTAMP_NTZ", False),
        ("DECIMAL(5, 2)", "DECIMAL(6, 3)", True),
        ("DECIMAL(5, 2)", "DECIMAL(5, 3)", False),
        ("DECIMAL(5, 2)", "DECIMAL(9, 1)", False),
        ("ARRAY<INT>", "ARRAY<BIGINT>", True),
        ("MAP<STRING, INT>", "MAP<STRING, STRING>", False),
        ("STRUCT<a: INT, b: INT>", "STRUCT<a: BIGINT, b: INT>", True),
        ("STRUCT<b: INT, a: INT>", "STRUCT<a: INT, b: INT>", False),
    ],
)
def test_can_safely_cast_accepts_only_lossless_casts(offered, declared, accepted):
    assert (
        can_safely_cast(DataType.fromDDL(offered), DataType.fromDDL(declared))
        == accepted
    )
