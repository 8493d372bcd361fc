"""Streaming source for a directory that producers continuously add Parquet files to."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tarnhouse import storage
from tarnhouse.schemas import Schema, as_struct, conform_to_schema


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age, overriding Spark's one-week default."""
    return spark.readStream.option("maxFileAge", "36500d")


@dataclass(frozen=True)
class Inbox:
    """A Parquet directory read as a stream. `portion_bytes` limits the size of each micro-batch."""

    spark: SparkSession = field(repr=False)
    folder: str
    schema: Schema
    portion_bytes: int | None = None

    def deliver(self, df: DataFrame) -> None:
        """Conform `df` to the inbox schema and append it as new Parquet files."""
        conform_to_schema(df, as_struct(self.schema)).write.parquet(
            self.folder, mode="append"
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each delivered file exactly once."""
        storage.make_folder(self.spark, self.folder)
        reader = file_stream_reader(self.spark).schema(self.schema)
        if self.portion_bytes:
            reader = reader.option("maxBytesPerTrigger", self.portion_bytes)
        return reader.parquet(self.folder)
