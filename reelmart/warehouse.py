"""Warehouse table definitions and their directory layout."""

import json
import threading
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.operators.merge import get_max_id, last_id
from reelmart.plans.documents import DOCUMENT_KEY
from reelmart.plans.marts import ALL_FACTORS, Factor, factor_named
from reelmart.plans.revenues import FACT_KEY, RECORD_KEY
from reelmart.plans.reviews import SCORE_KEY
from reelmart.runtime.files import Folder, ListingCache
from reelmart.runtime.session import configure_warehouse
from reelmart.sources.mart_tables import MartTables
from reelmart.sources.tables import AppendTable, KeyedTable, SnapshotTable

STAR_TABLES = (
    "dim_dates",
    "dim_distributors",
    "dim_movies_reviewers",
    "dim_movies",
    "dim_reviews_results",
    "fact_revenues",
)
CHANGE_TABLES = ("revenue_changes", "detail_changes")
ADOPTABLE_TABLES = ("raw_revenues_per_day", *CHANGE_TABLES, *STAR_TABLES)

# Each batch of a keyed table gets its own id range, so merges never scan for the maximum id.
IDS_PER_BATCH = 10**12

_IDS = {"id", "movie_id", "distributor_id", "reviewer_id"}
_INITIAL_TABLES_FILE = "_opening_tables.json"


class Warehouse:
    """The tables under a warehouse root directory. Each table is created on first write.

    If ``database`` is set, mart views are also published to that catalog database so other
    sessions can query them.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = configure_warehouse(spark)
        self.database = database
        self.root = Folder(spark, str(root))
        self._opening = json.loads(self.root.read_note(_INITIAL_TABLES_FILE) or "{}")
        self._id_lock = threading.Lock()
        self.listings = ListingCache()
        append = self.append_table
        keyed = self.keyed_table

        self.arrivals = append("landing/arrivals", schemas.ARRIVALS)
        self.raw_revenues = append("landing/raw_revenues_per_day", schemas.RAW_REVENUES)
        self.rejected_revenues = append(
            "landing/rejected_revenues", schemas.REJECTED_REVENUES
        )
        self.withdrawn_periods = append(
            "landing/withdrawn_periods", schemas.ROLLBACK_PERIODS
        )
        self.withdrawn_revenues = append(
            "landing/withdrawn_revenues", schemas.RAW_REVENUES
        )
        self.raw_details = append("landing/raw_details", schemas.RAW_DETAILS)
        self.skipped_files = append(
            "landing/skipped_detail_files", schemas.SKIPPED_DETAIL_FILES
        )

        self.revenues = keyed("staging/revenues", schemas.LATEST_REVENUES, RECORD_KEY)
        self.revenue_changes = append(
            "staging/revenue_changes", schemas.REVENUE_CHANGES
        )
        self.details = keyed("staging/details", schemas.LATEST_DETAILS, DOCUMENT_KEY)
        self.detail_changes = append("staging/detail_changes", schemas.DETAIL_CHANGES)

        self.lookup_log = append("lookups/log", schemas.LOOKUP_LOG)
        self.pending_titles = SnapshotTable(
            self.root / "lookups/pending",
            schemas.PENDING_TITLES,
            listings=self.listings,
        )

        self.dates = append("star/dim_dates", schemas.DIM_DATES)
        self.distributors = append("star/dim_distributors", schemas.DIM_DISTRIBUTORS)
        self.reviewers = append("star/dim_movies_reviewers", schemas.DIM_REVIEWERS)
        self.movies = keyed("star/dim_movies", schemas.STORED_MOVIES, ["title"])
        self.scores = keyed(
            "star/dim_reviews_results",
            schemas.STORED_SCORES,
            ["movie_id", "reviewer_id"],
        )
        self.facts = keyed(
            "star/fact_revenues", schemas.STORED_FACTS, ["movie_id", "date_id"]
        )
        self.film_changes = append("star/film_changes", schemas.FILM_CHANGES)

        self.quarantine = append(
            "held/quarantined_details", schemas.QUARANTINED_DETAILS
        )
        self.unmatched_scores = keyed(
            "held/unmatched_scores", schemas.UNMATCHED_SCORES, SCORE_KEY
        )
        self.parked_revenues = keyed(
            "held/parked_revenues", schemas.PENDING_REVENUES, FACT_KEY
        )

        self.film_ledger = keyed("marts/film_ledger", schemas.FILM_LEDGER, ["movie_id"])
        self.marts = MartTables(self.root / "marts", self.listings)

    @classmethod
    def adopt(
        cls, spark: SparkSession, root: str, tables: Mapping[str, str]
    ) -> "Warehouse":
        """Initialize a warehouse from existing Parquet tables, given as a name-to-path mapping.

        The tables are read in place and never written to, so they must not be moved or modified.
        """
        unknown = sorted(set(tables) - set(ADOPTABLE_TABLES))
        if unknown:
            raise ValueError(f"cannot adopt {', '.join(unknown)}")
        folder = Folder(spark, str(root))
        if folder.names():
            raise FileExistsError(f"{root} is in use already")
        table_uris = {
            name: Folder(spark, str(path)).uri() for name, path in tables.items()
        }
        folder.write_note(_INITIAL_TABLES_FILE, json.dumps(table_uris, indent=2))
        return cls(spark, root)

    def _opening_of(self, path: str) -> str | None:
        return self._opening.get(path.rpartition("/")[2])

    def append_table(self, path: str, schema: str) -> AppendTable:
        return AppendTable(
            self.root / path, schema, self._opening_of(path), self.listings
        )

    def keyed_table(
        self,
        path: str,
        schema: str,
        key: Sequence[str],
        initial_path: str | None = None,
    ) -> KeyedTable:
        initial_path = initial_path or self._opening_of(path)
        return KeyedTable(
            self.root / path, schema, key, opening=initial_path, listings=self.listings
        )

    def _star_tables(self) -> tuple[AppendTable | KeyedTable, ...]:
        return (
            self.dates,
            self.distributors,
            self.reviewers,
            self.movies,
            self.scores,
            self.facts,
        )

    def star(self) -> dict[str, DataFrame]:
        """Return the current rows of the six star schema tables, keyed by table name."""
        return {
            name: table.read() for name, table in zip(STAR_TABLES, self._star_tables())
        }

    def last_id(self, table: AppendTable | KeyedTable, before: str) -> Column:
        """Return the offset above which a batch assigns surrogate keys in a star schema table."""
        with self._id_lock:
            max_adopted_id = self.root.remembered(
                "_last-adopted-id", self._greatest_adopted_id
            )
        if isinstance(table, KeyedTable):
            return F.lit(
                max_adopted_id + (table.next_number(before) - 1) * IDS_PER_BATCH
            ).cast("long")
        return F.greatest(last_id(table.read(before)), F.lit(max_adopted_id))

    def _greatest_adopted_id(self) -> int:
        """Return the maximum id across the adopted star schema tables.

        Foreign keys are included so a new dimension row never reuses an id that orphaned facts
        still reference.
        """
        id_dfs = [
            table.opening_rows().select(
                F.greatest(F.lit(0), *sorted(_IDS & set(table.columns)))
            )
            for table in self._star_tables()
            if table.opening
        ]
        return get_max_id(reduce(DataFrame.union, id_dfs).toDF("id")) if id_dfs else 0

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a job."""
        return (self.root / "checkpoints" / job_name).path

    def compact(self, after_batches: int = 1) -> None:
        """Compact the keyed tables that have accumulated ``after_batches`` batches."""
        for table in vars(self).values():
            if isinstance(table, KeyedTable):
                table.compact(after_batches)

    def publish_views(self, factors: Sequence[str] = ALL_FACTORS) -> None:
        """Create or replace a view over the latest snapshot of each given mart."""
        for factor in map(factor_named, factors):
            mart = self.marts[factor.name].read().selectExpr(*factor.view_columns)
            mart.createOrReplaceTempView(factor.view)
            if self.database:
                self._publish_to_catalog(factor)

    def _publish_to_catalog(self, factor: Factor) -> None:
        paths = self.marts[factor.name].current_paths()
        if paths and (mart_folder := Folder(self.spark, *paths)).names():
            source = f"parquet.{_quote_identifier(mart_folder.uri())}"
        else:
            source = (
                "(SELECT '' AS label, 0L AS total_revenue, 0 AS build_number LIMIT 0)"
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(self.database)}.{factor.view} AS "
            f"SELECT {', '.join(factor.view_columns)} FROM {source}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
