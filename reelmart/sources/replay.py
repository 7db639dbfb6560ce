"""Replay archived input through the jobs to rebuild a warehouse or test a change."""

import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import reduce
from itertools import groupby
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelmart.functions.times import timestamp_ntz_literal
from reelmart.runtime.files import Draft, Folder, PublishedFolder
from reelmart.runtime.session import get_shuffle_partitions
from reelmart.sources.lineage import FILE_KEY, Feed


class FileReplay:
    """Restores the rows of a file archive as files in a feed directory."""

    def __init__(self, archive_df: DataFrame, folder: Folder):
        # Archived file names are untrusted. Hash them so they cannot control the output path.
        self._files = archive_df.withColumn(FILE_KEY, F.sha2("source_name", 256))
        self.feed = Feed(folder, manifest=self._files.drop("file_text"))

    def deliver(self, name: str, condition: Column | None = None) -> PublishedFolder:
        """Publish files matching ``condition`` (all by default) to the subdirectory ``name``."""
        files_df = self._files if condition is None else self._files.filter(condition)
        # Per-file overhead dominates the write cost, so spread the files across all tasks.
        num_partitions = get_shuffle_partitions(files_df.sparkSession)
        text_df = files_df.select(FILE_KEY, "file_text").repartition(
            num_partitions, FILE_KEY
        )
        folder = self.feed.folder
        if folder.is_mounted():
            return _stage_on_mount(text_df, folder).publish_as(name)
        return folder.draft(
            text_df.write.format("text").partitionBy(FILE_KEY)
        ).publish_as(name)


def _stage_on_mount(text_df: DataFrame, folder: Folder) -> Draft:
    """Stage the same files as Spark's text writer, but in one subdirectory per task.

    On a mounted file system, Spark's writer spawns three ``chmod`` processes per file unless
    Hadoop's native library is installed. It also creates one directory per file, which every
    listing must traverse.
    """
    staging_dir = Draft(folder)
    root = staging_dir.absolute_path()

    def write_partition(rows: Iterator[Row]) -> None:
        if not Path(root).is_dir():
            raise FileNotFoundError(
                f"the driver and the executors must share the folder {root}"
            )
        partition_dir = Path(root, f"share-{TaskContext.get().partitionId()}")
        partition_dir.mkdir(exist_ok=True)
        # Write to a temp file and rename it, so two task attempts cannot interleave their output.
        temp_path = partition_dir / f".{uuid.uuid4().hex}"
        for file_key, chunks in groupby(rows, lambda row: row[FILE_KEY]):
            with temp_path.open("wb") as file:
                file.writelines(chunk.content + b"\n" for chunk in chunks)
            temp_path.replace(partition_dir / f"part-{FILE_KEY}={file_key}.txt")

    content_df = text_df.select(
        FILE_KEY, F.concat_ws("", "file_text").cast("binary").alias("content")
    )
    content_df.sortWithinPartitions(FILE_KEY).foreachPartition(write_partition)
    return staging_dir


def compute_period_boundaries(
    dfs: Sequence[DataFrame], time_column: str, num_periods: int
) -> list[datetime]:
    """Return the timestamps that split the overall range of ``time_column`` into equal periods."""
    times_df = reduce(DataFrame.union, (df.select(time_column) for df in dfs))
    min_time, max_time = times_df.agg(F.min(time_column), F.max(time_column)).first()
    if min_time == max_time:
        return []
    return [
        min_time + (max_time - min_time) * step / num_periods
        for step in range(1, num_periods)
    ]


def iter_period_filters(
    time_column: str, boundaries: Sequence[datetime]
) -> Iterator[tuple[str, Column]]:
    """Yield a name and a filter condition for each period. Together the filters cover all rows."""
    timestamp = F.col(time_column)
    for number, (start, end) in enumerate(
        zip([None, *boundaries], [*boundaries, None]), start=1
    ):
        at_or_after_start = (
            timestamp >= timestamp_ntz_literal(start) if start else F.lit(True)
        )
        before_end = timestamp < timestamp_ntz_literal(end) if end else F.lit(True)
        yield f"delivery-{number}", at_or_after_start & before_end
