"""Replay stored rows as a stream to backfill a training job from historical data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from siftline.operators.ordered import split_into_ranges
from siftline.sources import files
from siftline.sources.scratch import create_scratch_dir
from siftline.sources.tables import stream_files


class TableReplay:
    """Replays a table through ``stream`` in up to ``portions`` chunks, by ascending range of an integer expression."""

    def __init__(self, rows: DataFrame, order_expr: str, portions: int):
        spark = rows.sparkSession
        self._inbox = create_scratch_dir(spark, "replay")
        self._portions = split_into_ranges(rows, order_expr, portions)
        self.stream = stream_files(spark, f"{self._inbox}/delivered-*", rows.schema)

    def deliveries(self) -> Iterator[int]:
        """Publish one chunk per iteration and yield its index. An atomic rename prevents reads of partial files."""
        for index, chunk_df in enumerate(self._portions):
            chunk_df.write.parquet(f"{self._inbox}/pending-{index}")
            files.rename(
                chunk_df.sparkSession,
                f"{self._inbox}/pending-{index}",
                f"{self._inbox}/delivered-{index}",
            )
            yield index
