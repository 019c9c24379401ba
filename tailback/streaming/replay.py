"""Replay stored deliveries as a stream, to backfill or test a streaming job's tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from tailback.functions.times import epoch_seconds
from tailback.sources.files import restore_files
from tailback.storage.filesystem import Folder

DEFAULT_WAVES = 3


def with_wave(rows: DataFrame, num_waves: int) -> DataFrame:
    """Add a zero-based ``wave`` column that buckets rows by approximate ``landed_at`` quantile."""
    landed_at = epoch_seconds(col("landed_at"))
    quantiles = [wave / num_waves for wave in range(1, num_waves + 1)]
    bounds = rows.agg(percentile_approx(landed_at, quantiles, 100)).first()[0] or []
    return rows.withColumn(
        "wave", sum(((landed_at > b).cast("int") for b in bounds[:-1]), lit(0))
    )


class Replay:
    """Publishes one wave (batch) of rows per iteration to the source folder of ``stream``."""

    def __init__(
        self, rows: DataFrame, folder: str, num_waves: int = DEFAULT_WAVES
    ) -> None:
        spark = rows.sparkSession
        self._waves = num_waves
        self._folder = Folder(spark, folder)
        self._folder.create("landed")
        with_wave(rows, num_waves).write.partitionBy("wave").parquet(
            self._folder.child("held")
        )
        self.stream = spark.readStream.schema(rows.schema).parquet(
            self._folder.child("landed"), recursiveFileLookup=True
        )

    def __iter__(self) -> Iterator[int]:
        staged_partitions = self._folder.names("held")
        for wave in range(self._waves):
            if f"wave={wave}" in staged_partitions:
                self._folder.publish(f"held/wave={wave}", f"landed/{wave}")
            elif wave == 0:
                empty_df = self.stream.sparkSession.createDataFrame(
                    [], self.stream.schema
                )
                empty_df.write.parquet(self._folder.child("landed", "0"))
            yield wave


def replay_files(
    files_df: DataFrame, folder: str, num_waves: int = DEFAULT_WAVES
) -> Iterator[int]:
    """Restore one wave (batch) of files to ``folder`` per iteration and yield its index."""
    bucketed_df = with_wave(files_df, num_waves)
    for wave in range(num_waves):
        restore_files(bucketed_df.where(col("wave") == wave), folder)
        yield wave
