"""Schema enforcement: match columns by name and allow only lossless casts."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from tarnhouse.errors import SchemaMismatch
from tarnhouse.functions.names import named

Schema = StructType | str

# Each type can be widened losslessly to any later type in the same chain.
_WIDENINGS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
)


def as_struct(schema: Schema) -> StructType:
    """Convert a StructType or DDL string to a StructType with every column nullable."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return struct.toNullable()


def can_safely_cast(source: DataType, target: DataType) -> bool:
    """Return whether every value of type `source` can be cast losslessly to `target`.

    This is stricter than Spark's INSERT, which casts numbers to strings and truncates fractions.
    """
    if source == target or isinstance(source, NullType):
        return True
    match source, target:
        case ArrayType(), ArrayType():
            return can_safely_cast(source.elementType, target.elementType)
        case MapType(), MapType():
            can_cast_keys = can_safely_cast(source.keyType, target.keyType)
            return can_cast_keys and can_safely_cast(source.valueType, target.valueType)
        case StructType(), StructType():
            return source.names == target.names and all(
                can_safely_cast(field.dataType, target[field.name].dataType)
                for field in source
            )
        case DecimalType(), DecimalType():
            extra_scale = target.scale - source.scale
            return 0 <= extra_scale <= target.precision - source.precision
    return any(
        source in chain and target in chain[chain.index(source) :]
        for chain in _WIDENINGS
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of `df` to match `schema`, filling missing columns with null.

    Raises SchemaMismatch for a duplicate or undeclared column, or one that can't be cast safely.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if len(source_fields) < len(df.columns):
        raise SchemaMismatch(f"offered columns repeat a name: {df.columns}")
    extra_columns = sorted(
        source_fields.keys() - {name.lower() for name in schema.names}
    )
    if extra_columns:
        raise SchemaMismatch(
            f"columns {extra_columns} are not among the declared {schema.names}"
        )
    return df.select(
        *[
            _conform_column(source_fields.get(field.name.lower()), field)
            for field in schema
        ]
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from rows of Python values, matched to `schema` by position.

    Raises SchemaMismatch for a row of the wrong length or a value of the wrong type.
    """
    struct, rows = as_struct(schema), list(rows)
    for row in rows:
        if isinstance(row, str | dict) or len(row) != len(struct):
            raise SchemaMismatch(
                f"expected one value for each of {struct.names}, actual {row!r}"
            )
    columns = [
        _to_arrow_array([row[i] for row in rows], field)
        for i, field in enumerate(struct)
    ]
    return spark.createDataFrame(pa.table(columns, names=struct.names), struct)


def _conform_column(source: StructField | None, target: StructField) -> Column:
    if source is not None and not can_safely_cast(source.dataType, target.dataType):
        raise SchemaMismatch(
            f"column {target.name}: expected {target.dataType.simpleString()}, "
            f"actual {source.dataType.simpleString()}"
        )
    column = F.lit(None) if source is None else named(source.name)
    return column.cast(target.dataType).alias(target.name)


def _to_arrow_array(values: list, field: StructField) -> pa.Array:
    error_prefix = f"column {field.name}: expected {field.dataType.simpleString()}"
    # Reject floats in integer columns, since Arrow would truncate them.
    if isinstance(field.dataType, IntegralType) and any(
        isinstance(v, float) for v in values
    ):
        raise SchemaMismatch(f"{error_prefix}, actual float")
    try:
        return pa.array(values, to_arrow_type(field.dataType))
    except (pa.ArrowException, OverflowError) as error:
        raise SchemaMismatch(f"{error_prefix}: {error}") from error
