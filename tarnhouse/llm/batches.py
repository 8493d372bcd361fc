"""Running numpy code on the Arrow batches of a DataFrame."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tarnhouse.llm.columns import private_name
from tarnhouse.llm.memory import release_memory
from tarnhouse.schemas import as_struct
from tarnhouse.session import get_shuffle_partitions
from tarnhouse.workers import ship_package

# One sequence of values for each field of a schema.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_VECTOR_CHUNK_SCHEMA = "part INT, is_set BINARY, values BINARY"


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Iterable[Columns]],
) -> DataFrame:
    """Add the columns of `schema`, replacing any of the same name.

    `compute` gets a batch of `source` and yields the new columns for consecutive runs of its rows.
    All other columns stay in the JVM, so they may have any name and type.
    """
    ship_package(rows.sparkSession)
    struct = as_struct(schema)
    fields = to_arrow_schema(struct)

    @F.arrow_udf(struct)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in compute(batch):
                yield _to_record_batch(columns, fields).to_struct_array()
            release_memory()

    result = private_name("computed")
    added = {name: F.col(result)[name] for name in struct.names}
    return rows.withColumn(result, computed(source)).withColumns(added).drop(result)


def map_batches(
    rows: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Turn the batches of each task into any number of rows of `schema`."""
    ship_package(rows.sparkSession)
    struct = as_struct(schema)
    fields = to_arrow_schema(struct)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(columns, fields) for columns in compute(batches))
        release_memory()

    return rows.mapInArrow(mapped, struct)


def slice_by_bytes(texts: pa.Array, max_bytes: int = 2**20) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, so that working memory follows `max_bytes`."""
    for first, end in chunk_ranges(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[first:end]


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into ranges of a total size up to `limit`; a larger item is alone in its range."""
    totals = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    first = 0
    while first < len(sizes):
        end = max(
            first + 1, int(np.searchsorted(totals, totals[first] + limit, "right")) - 1
        )
        yield first, end
        first = end


def sum_vectors(
    rows: DataFrame,
    size: int,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    dtype: type = np.float64,
    finish: Callable[[np.ndarray], np.ndarray] = lambda sums: sums,
) -> np.ndarray:
    """Add up a vector of fixed `size` over all rows; `add` adds a batch to a task's own total.

    The tasks' totals are cut into parts and each part is summed by a reducer of its own, so that
    only one finished vector is collected, however many tasks there are. The reducers apply `finish`
    to their sums, which may turn each into a narrower type, but must leave 0 as 0.
    """
    reducers = get_shuffle_partitions(rows.sparkSession)
    width = -(-size // reducers)
    final_type = finish(np.zeros(0, dtype)).dtype

    def packed(parts: Iterable[tuple[int, np.ndarray]]) -> Iterator[Columns]:
        filled = [
            (part, np.packbits(values != 0).tobytes(), values[values != 0].tobytes())
            for part, values in parts
            if values.any()
        ]
        if filled:
            yield list(zip(*filled))

    def unpacked(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, bytes]]:
        for batch in batches:
            for part, is_set, values in zip(*batch.to_pydict().values()):
                places = np.unpackbits(
                    np.frombuffer(is_set, np.uint8), count=width
                ).view(bool)
                yield part, places, values

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(width))
        for part, places, values in unpacked(batches):
            totals[part][places] += np.frombuffer(values, dtype)
        return packed(
            (part, finish(sums.astype(dtype))) for part, sums in totals.items()
        )

    def task_total(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(reducers * width, dtype)
        for batch in batches:
            add(total[:size], batch)
        return packed(enumerate(total.reshape(reducers, width)))

    partial = map_batches(rows, _VECTOR_CHUNK_SCHEMA, task_total).repartitionById(
        reducers, "part"
    )
    finished = map_batches(partial, _VECTOR_CHUNK_SCHEMA, summed)
    result = np.zeros((reducers, width), final_type)
    for part, places, values in unpacked(finished.toArrow().to_batches()):
        result[part][places] = np.frombuffer(values, final_type)
    return result.ravel()[:size]


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)
