"""Data mart storage: one snapshot table per mart, each replaceable independently."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.plans.marts import ALL_FACTORS, FACTORS, factor_named
from reelmart.runtime.files import Folder, ListingCache
from reelmart.sources.tables import Commit, SnapshotTable


class MartTables:
    """Mart tables that share one build sequence. Each row records its ``build_number``."""

    def __init__(self, folder: Folder, listings: ListingCache):
        self.folder = folder
        self._tables = {
            name: SnapshotTable(folder / factor.view, schemas.MARTS, listings=listings)
            for name, factor in FACTORS.items()
        }

    def __getitem__(self, factor: str) -> SnapshotTable:
        return self._tables[factor_named(factor).name]

    def draft(self, tag: str, marts_df: DataFrame, factors: Sequence[str]) -> Commit:
        """Stage the marts for ``factors`` in one pass, skipping any that already have ``tag``."""
        pending_factors = [
            name for name in dict.fromkeys(factors) if tag not in self[name].tags()
        ]
        if not pending_factors:
            return lambda: None
        build_number = max(
            table.next_number(before=tag) for table in self._tables.values()
        )
        df = marts_df.withColumn("build_number", F.lit(build_number))
        df = df.selectExpr(*self[pending_factors[0]].columns, "factor AS mart")
        staged = self.folder.draft(df.write.format("parquet").partitionBy("mart"))

        def commit() -> None:
            for name in pending_factors:
                self[name].commit(
                    staged.part(f"mart={name}", self[name].folder), tag, build_number
                )
            staged.discard()

        return commit

    def read(self, factors: Sequence[str] = ALL_FACTORS) -> DataFrame:
        paths = (path for name in factors for path in self[name].current_paths())
        return self[factors[0]].scan(*paths)

    def last_built(
        self, factors: Sequence[str], tag_filter: Callable[[str], bool], before: str
    ) -> DataFrame:
        """Read each mart's latest build that precedes tag ``before`` and passes ``tag_filter``."""
        latest_tags = {
            name: [*filter(tag_filter, self[name].tags(before))][-1:]
            for name in factors
        }
        paths = (
            path for name in factors for path in self[name].paths_of(*latest_tags[name])
        )
        return self[factors[0]].scan(*paths)
