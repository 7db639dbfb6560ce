"""Parquet tables written incrementally by micro-batches.

A table is a directory of ``batch=<number>-<tag>`` subdirectories. The tag identifies the
micro-batch that wrote the subdirectory, and an existing tag is never rewritten, which makes every
``foreachBatch`` sink idempotent. A job retried after a failure passes its own tag as ``before``
when reading, so it sees the same table state as its first attempt.

A table may start from ``opening``, a read-only initial Parquet dataset. Each table supports one
writer at a time.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelmart.runtime.caching import run_concurrently
from reelmart.runtime.files import UNLIMITED_FILE_AGE, Draft, Folder, ListingCache
from reelmart.runtime.session import get_batch_limit_options, get_bucket_count
from reelmart.sources.buckets import Bucketing

# Parquet bytes per task in each micro-batch of a backlog: about two million revenue rows.
BATCH_BYTES_PER_TASK = 16 * 2**20
COMPACT_AFTER_BATCHES = 50

_BATCH_COLUMN = "batch"
_VERSION_COLUMN = "batch_number"
_DELETED_COLUMN = "is_deleted"
_COMPACTED_TAG = "compacted"

# A callback that commits a staged batch to its table.
Commit = Callable[[], None]


def _noop_commit() -> None:
    """Do nothing. Used when a batch has already been committed."""


def stage_concurrently(spark: SparkSession, *drafts: Callable[[], Commit]) -> Commit:
    """Stage batches concurrently and return a callback that commits them in the order given."""
    commits = run_concurrently(spark, *drafts)

    def commit_all() -> None:
        for commit in commits:
            commit()

    return commit_all


def write_concurrently(spark: SparkSession, *drafts: Callable[[], Commit]) -> None:
    """Stage batches for several tables concurrently, then commit them in the order given."""
    commit = stage_concurrently(spark, *drafts)
    commit()


def _parse_batch_number(batch: str) -> int:
    return int(batch.partition("-")[0].removeprefix(f"{_BATCH_COLUMN}="))


def _parse_batch_tag(batch: str) -> str:
    return batch.partition("-")[2]


def _is_compacted(batch: str) -> bool:
    return _parse_batch_tag(batch) == _COMPACTED_TAG


class _BatchTable:
    def __init__(
        self,
        folder: Folder,
        schema: str,
        opening: str | None = None,
        listings: ListingCache | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.opening = opening
        self._listings = listings or ListingCache()

    def _batches(self, before: str | None = None) -> list[str]:
        names = (
            name
            for name in self._listings.of(self.folder)
            if name.startswith(f"{_BATCH_COLUMN}=")
        )
        batches = sorted(
            names, key=lambda batch: (_parse_batch_number(batch), _is_compacted(batch))
        )
        tags = [_parse_batch_tag(batch) for batch in batches]
        return batches[: tags.index(before)] if before in tags else batches

    def _paths(self, batches: Sequence[str]) -> list[str]:
        return [(self.folder / batch).path for batch in batches]

    def _stream_reader(
        self, bounded: bool = True, min_tasks: int = 1
    ) -> DataStreamReader:
        limit_options = (
            get_batch_limit_options(self.spark, BATCH_BYTES_PER_TASK, min_tasks)
            if bounded
            else {}
        )
        reader = self.spark.readStream.schema(self.schema)
        return reader.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE, **limit_options
        )

    def scan(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self.empty()
        )

    def next_number(self, before: str | None = None) -> int:
        """Return the next batch number, starting at 1."""
        return max(map(_parse_batch_number, self._batches(before)), default=0) + 1

    def commit(self, staging_dir: Draft, tag: str, number: int | None = None) -> None:
        """Commit a fully staged batch by renaming its directory into the table."""
        name = f"{_BATCH_COLUMN}={self.next_number() if number is None else number:08d}-{tag}"
        staging_dir.publish_as(name)
        self._listings.add(self.folder, name)

    def draft(self, tag: str, df: DataFrame) -> Commit:
        """Stage a batch unless ``tag`` is already committed, and return the commit callback."""
        if tag in self.tags():
            return _noop_commit
        staging_dir = self.folder.draft(
            df.select(*self.columns).write.format("parquet")
        )
        return lambda: self.commit(staging_dir, tag)

    def write(self, tag: str, df: DataFrame, **options) -> None:
        """Stage a batch and commit it immediately."""
        commit = self.draft(tag, df, **options)
        commit()

    def tags(self, before: str | None = None) -> list[str]:
        """Return the committed batch tags, oldest first."""
        return [_parse_batch_tag(batch) for batch in self._batches(before)]

    def paths_of(self, *tags: str) -> list[str]:
        return self._paths(
            [batch for batch in self._batches() if _parse_batch_tag(batch) in tags]
        )

    def written_by(self, *tags: str) -> DataFrame:
        """Read the rows written by the batches with the given tags."""
        return self.scan(*self.paths_of(*tags))

    def opening_rows(self) -> DataFrame:
        return self.scan(self.opening) if self.opening else self.empty()

    def empty(self) -> DataFrame:
        # LIMIT 0 lets the optimizer eliminate joins and unions with this empty relation.
        return self.spark.sql(
            f"SELECT inline(array(NULL::struct<{self.schema}>)) LIMIT 0"
        )

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


class AppendTable(_BatchTable):
    """An append-only table that can also be read as a stream."""

    def read(self, before: str | None = None) -> DataFrame:
        return self.opening_rows().unionByName(
            self.scan(*self._paths(self._batches(before)))
        )

    def stream(
        self, bounded: bool = True, into: Sequence["KeyedTable"] = ()
    ) -> DataFrame:
        """Stream unread rows in size-limited micro-batches, or in one batch if not ``bounded``.

        Each batch requires a full scan of the merge targets in ``into``, so the size limit scales
        with their smallest bucket count.
        """
        num_buckets = min((table.bucketing.count for table in into), default=1)
        reader = self._stream_reader(bounded, num_buckets)
        stream_df = reader.parquet(self.folder.make().path)
        if not self.opening:
            return stream_df
        # A file stream only accepts a single file if its path is a glob pattern.
        parent, _, name = self.opening.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent or '.'}/{{{name}}}").unionByName(stream_df)


class SnapshotTable(_BatchTable):
    """A table in which each batch is a full snapshot, readable as plain Parquet."""

    def current_paths(self, before: str | None = None) -> list[str]:
        """Return a list with the latest batch's path, or an empty list if there are no batches."""
        return self._paths(self._batches(before)[-1:])

    def read(self, before: str | None = None) -> DataFrame:
        return self.scan(*self.current_paths(before))


class KeyedTable(_BatchTable):
    """A merge-on-read table in which each key's rows come from the latest batch that wrote it.

    All batches are bucketed by the key, so reads and merges never shuffle stored rows. The
    initial dataset, if any, is copied into buckets once, before the first merge.
    """

    def __init__(self, folder: Folder, schema: str, key: Sequence[str], **options):
        super().__init__(folder, schema, **options)
        self.key = list(key)

    @cached_property
    def bucketing(self) -> Bucketing:
        num_buckets = self.folder.remembered(
            "_buckets", lambda: get_bucket_count(self.spark)
        )
        return Bucketing(self.key, num_buckets)

    def draft(
        self,
        tag: str,
        df: DataFrame,
        delete_when: Column | None = None,
        extra_columns: Sequence[str] = (),
    ) -> Commit:
        """Stage an upsert of ``df`` by key, writing rows that match ``delete_when`` as tombstones.

        ``extra_columns`` are stored with the table's columns but only read by ``written_beside``.
        """
        if tag in self.tags():
            return _noop_commit
        self.draft_opening()()
        return self._draft_buckets(
            tag, self.next_number(), df, delete_when, extra_columns
        )

    def draft_opening(self) -> Commit:
        if not self.opening or self._batches():
            return _noop_commit
        return self._draft_buckets(_COMPACTED_TAG, 0, self.opening_rows())

    def compact(self, after_batches: int = COMPACT_AFTER_BATCHES) -> None:
        """Compact the table into one batch if at least ``after_batches`` batches are uncompacted.

        The compacted batch supersedes all earlier ones and reuses the number of the last batch it
        includes, so compaction can run concurrently with a writer.
        """
        batches = self._layers()
        if sum(not _is_compacted(batch) for batch in batches) >= after_batches:
            current_df = self._current(self._versions(batches), batches)
            self._draft_buckets(
                _COMPACTED_TAG, _parse_batch_number(batches[-1]), current_df
            )()

    def read(self, before: str | None = None) -> DataFrame:
        batches = self._layers(before)
        return (
            self._current(self._versions(batches), batches)
            if batches
            else self.opening_rows()
        )

    def versions(self, before: str | None = None) -> DataFrame:
        """Return current rows and any older versions not yet compacted, which avoids a sort."""
        return self._versions(self._layers(before)).select(*self.columns)

    def written_by(self, *tags: str) -> DataFrame:
        batches = [
            batch for batch in self._batches() if _parse_batch_tag(batch) in tags
        ]
        return (
            self._current(self._versions(batches), batches) if batches else self.empty()
        )

    def written_beside(self, tag: str, extra_schema: str) -> DataFrame:
        """Read the rows upserted by one batch, including the columns in ``extra_schema``."""
        reader = self.spark.read.schema(
            f"{self.schema}, {extra_schema}, {_DELETED_COLUMN} boolean"
        )
        return (
            reader.parquet(*self.paths_of(tag))
            .filter(f"NOT {_DELETED_COLUMN}")
            .drop(_DELETED_COLUMN)
        )

    def stream_of(self, tag_glob: str) -> DataFrame:
        """Stream the rows written by batches whose tags match ``tag_glob``."""
        return self._stream_reader().parquet(
            f"{self.folder.make().path}/{_BATCH_COLUMN}=*-{tag_glob}"
        )

    def match(
        self, batch: DataFrame, columns: Sequence[str], before: str | None
    ) -> DataFrame:
        """Left join ``batch`` to the current rows by key, adding their ``columns`` as ``stored``.

        The ``stored`` struct is null for unmatched keys. Only the batch is shuffled, to match the
        table's bucketing, and it is held in memory as the build side of a hash join. The table is
        scanned once and is not sorted for the join.
        """
        self.draft_opening()()
        batches = self._layers(before)
        stored_struct = F.when(~F.col(_DELETED_COLUMN), F.struct(*columns)).alias(
            "stored"
        )
        versions_df = self._versions(batches).select(
            *self.key, stored_struct, _VERSION_COLUMN
        )
        joined_df = (
            self.bucketing.deal(batch)
            .hint("shuffle_hash")
            .join(versions_df, self.key, "left")
        )
        return self._newest(joined_df, batches).drop(_VERSION_COLUMN)

    def having(self, values: DataFrame, before: str | None = None) -> DataFrame:
        """Semi join the current rows to ``values`` on all columns of ``values``."""
        batches = self._layers(before)
        join_keys = values.columns
        versions_df = self._versions(batches)
        matched_df = versions_df.join(values, join_keys, "left_semi")
        if len(batches) < 2 or set(join_keys) <= set(self.key):
            return self._current(matched_df, batches)
        # A newer version may no longer match, so check all versions of the matched keys.
        candidates_df = versions_df.join(
            matched_df.select(*self.key).hint("shuffle_hash"), self.key, "left_semi"
        )
        return (
            self._current(candidates_df, batches)
            .join(values, join_keys, "left_semi")
            .select(*self.columns)
        )

    def _draft_buckets(
        self,
        tag: str,
        number: int,
        df: DataFrame,
        delete_when: Column | None = None,
        extra_columns: Sequence[str] = (),
    ) -> Commit:
        is_deleted = (F.lit(False) if delete_when is None else delete_when).alias(
            _DELETED_COLUMN
        )
        staging_dir = Draft(self.folder)
        versions_df = df.select(
            *self.columns,
            *extra_columns,
            F.lit(number).alias(_VERSION_COLUMN),
            is_deleted,
        )
        self.bucketing.write(versions_df, staging_dir)
        return lambda: self.commit(staging_dir, tag, number)

    def _layers(self, before: str | None = None) -> list[str]:
        """Return the latest compacted batch and those after it, or all if none is compacted."""
        batches = self._batches(before)
        return batches[
            max((i for i, b in enumerate(batches) if _is_compacted(b)), default=0) :
        ]

    def _versions(self, batches: Sequence[str]) -> DataFrame:
        if not batches:
            return self.opening_rows().withColumns(
                {_VERSION_COLUMN: F.lit(0), _DELETED_COLUMN: F.lit(False)}
            )
        schema = f"{self.schema}, {_VERSION_COLUMN} int, {_DELETED_COLUMN} boolean"
        return self.bucketing.read(self.folder, batches, schema)

    def _newest(self, versions_df: DataFrame, batches: Sequence[str]) -> DataFrame:
        if len(batches) < 2:
            return versions_df
        rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc(_VERSION_COLUMN))
        )
        return versions_df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

    def _current(self, versions_df: DataFrame, batches: Sequence[str]) -> DataFrame:
        return (
            self._newest(versions_df, batches)
            .filter(f"NOT {_DELETED_COLUMN}")
            .select(*self.columns)
        )
