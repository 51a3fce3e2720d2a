"""Read input datasets with their declared schemas."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playledger.schemas import INPUT_SCHEMAS

Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class Source:
    """A file, directory or glob that holds all or part of an input dataset.

    ``game`` sets ``game_name`` for logs that do not include it, for example when each game server
    writes its own log.
    """

    path: str
    format: str = "parquet"
    game: str | None = None


@dataclass(frozen=True)
class Inputs:
    """Input locations. Each defaults to ``<folder>/<name>.parquet`` unless set in ``sources``."""

    folder: str
    sources: Mapping[str, Sequence[Source]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := set(self.sources).difference(INPUT_SCHEMAS):
            raise ValueError(f"there are no inputs called {sorted(unknown)}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all sources of an input into one DataFrame."""
        return self._union(name, lambda: spark.read)

    def stream(self, spark: SparkSession, name: str, files_per_batch: int) -> DataFrame:
        """Read an input as a file stream over its source directories."""
        return self._union(
            name, lambda: spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        )

    def _union(self, name: str, reader_factory: Callable[[], Reader]) -> DataFrame:
        dfs = []
        for source in self.sources.get(name) or [
            Source(f"{self.folder}/{name}.parquet")
        ]:
            reader = (
                reader_factory().schema(INPUT_SCHEMAS[name]).option("mode", "FAILFAST")
            )
            df = reader.format(source.format).load(source.path)
            dfs.append(
                df.withColumn("game_name", F.lit(source.game)) if source.game else df
            )
        return reduce(DataFrame.unionByName, dfs)


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the input ``name`` from a directory of Parquet tables."""
    return Inputs(input_dir).read(spark, name)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 CSV exports under ``path``, one row per non-empty file.

    ``export_id`` increases with download time: the high bits hold the modification time in
    milliseconds, and the low bits hold a path hash to distinguish files with the same timestamp.
    """
    path_hash_bits = 20
    shifted_mtime = F.shiftleft(F.unix_millis("modificationTime"), path_hash_bits)
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        (shifted_mtime + F.pmod(F.xxhash64("path"), F.lit(1 << path_hash_bits))).alias(
            "export_id"
        ),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").cast("string"),
    )
