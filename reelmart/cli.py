"""Run the box-office warehouse pipeline, a single stage, or a predefined query."""

import argparse
import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmart import schemas
from reelmart.functions.times import utc_now
from reelmart.operators.enrichment import LookupService
from reelmart.plans.marts import (
    ALL_FACTORS,
    DEFAULT_RANKING_SIZE,
    MAX_RANKING_SIZE,
    MIN_RANKING_SIZE,
    rank_factor,
)
from reelmart.queries.catalog import all_queries
from reelmart.repair import repair_star
from reelmart.reports.feed_files import RECENT_MINUTES, filter_recent_rows
from reelmart.runtime.files import Folder
from reelmart.runtime.session import build_session
from reelmart.sources.lineage import Feed
from reelmart.sources.lookup_service import HttpLookupService, RecordedLookupService
from reelmart.streaming.consumer import MicroBatchConsumer
from reelmart.streaming.cycle import WarehouseCycle
from reelmart.streaming.landing import detail_landing, revenue_landing
from reelmart.streaming.lookups import DetailFetcher, LookupSettings
from reelmart.streaming.marts import mart_refresh, rebuild_marts
from reelmart.streaming.outbox import LookupRequestPublisher
from reelmart.streaming.rollback import roll_back
from reelmart.streaming.staging import refresh_staging
from reelmart.streaming.star import LOADERS, build_star_consumer
from reelmart.warehouse import ADOPTABLE_TABLES, Warehouse

API_KEY_VARIABLE = "REELMART_API_KEY"
MAX_DISPLAY_ROWS = 200

Arguments = argparse.Namespace


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _create_feed(spark: SparkSession, path: str) -> Feed:
    return Feed(Folder(spark, path))


def _create_lookup_service(
    spark: SparkSession, args: Arguments
) -> LookupService | None:
    if args.recorded:
        responses_df = spark.read.schema(schemas.LOOKUP_RESPONSES).parquet(
            args.recorded
        )
        return RecordedLookupService(responses_df)
    return (
        HttpLookupService(args.service, os.environ[API_KEY_VARIABLE])
        if args.service
        else None
    )


def _build_lookup_settings(args: Arguments) -> LookupSettings:
    return LookupSettings(
        *(getattr(args, field.name) for field in fields(LookupSettings))
    )


def _run_consumer(consumer: MicroBatchConsumer, args: Arguments) -> None:
    if args.watch is None:
        consumer.catch_up()
    else:
        replace(
            consumer, interval=args.watch or consumer.interval
        ).start().awaitTermination()


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _import_tables(spark: SparkSession, args: Arguments) -> None:
    """initialize a warehouse from existing Parquet tables"""
    table_paths = {
        name: getattr(args, name) for name in ADOPTABLE_TABLES if getattr(args, name)
    }
    Warehouse.adopt(spark, args.warehouse, table_paths)


def _run_pipeline(spark: SparkSession, args: Arguments) -> None:
    """process new files through all stages, from ingestion to the marts"""
    feeds = _create_feed(spark, args.revenues), _create_feed(spark, args.details)
    lookup_args = _create_lookup_service(spark, args), _build_lookup_settings(args)
    cycle = WarehouseCycle(_create_warehouse(spark, args), *feeds, *lookup_args)
    if args.watch is None:
        cycle.run()
    else:
        _run_consumer(cycle.on_arrivals(), args)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """ingest new revenue CSV files and log rejected records"""
    _run_consumer(
        revenue_landing(
            _create_warehouse(spark, args), _create_feed(spark, args.revenues)
        ),
        args,
    )


def _load_details(spark: SparkSession, args: Arguments) -> None:
    """ingest new film JSON files"""
    _run_consumer(
        detail_landing(
            _create_warehouse(spark, args), _create_feed(spark, args.details)
        ),
        args,
    )


def _stage(spark: SparkSession, args: Arguments) -> None:
    """refresh staging with the latest revenues and details"""
    refresh_staging(_create_warehouse(spark, args))


def _fetch_details(spark: SparkSession, args: Arguments) -> None:
    """look up titles with missing details and load the responses"""
    lookup_args = _create_lookup_service(spark, args), _build_lookup_settings(args)
    DetailFetcher(
        _create_warehouse(spark, args), _create_feed(spark, args.details), *lookup_args
    ).run()


def _request_lookups(spark: SparkSession, args: Arguments) -> None:
    """publish a lookup request to the outbox if revenue rows have been ingested"""
    publisher = LookupRequestPublisher(
        _create_warehouse(spark, args), _build_lookup_settings(args)
    )
    if args.now:
        publisher.send(f"by-hand-{uuid.uuid4().hex}")
    else:
        _run_consumer(publisher.sender(), args)


def _serve_lookups(spark: SparkSession, args: Arguments) -> None:
    """process the lookup requests in the outbox, each with its own settings"""
    warehouse = _create_warehouse(spark, args)
    fetcher = DetailFetcher(
        warehouse,
        _create_feed(spark, args.details),
        _create_lookup_service(spark, args),
    )
    _run_consumer(LookupRequestPublisher(warehouse).receiver(fetcher), args)


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """remove the revenue rows loaded within a time range from staging"""
    roll_back(_create_warehouse(spark, args), args.start, args.end)


def _repair_star(spark: SparkSession, args: Arguments) -> None:
    """write a copy of the star schema that satisfies all key constraints"""
    outcomes_df = repair_star(
        _create_warehouse(spark, args).star(), Folder(spark, args.target), utc_now()
    )
    outcomes_df.groupBy("table_name", "outcome").count().orderBy(
        "table_name", "outcome"
    ).show()


def _load_star(spark: SparkSession, args: Arguments) -> None:
    """merge unprocessed changes into the star schema"""
    _run_consumer(
        build_star_consumer(
            _create_warehouse(spark, args), args.part, over_staging=args.over_staging
        ),
        args,
    )


def _refresh_marts(spark: SparkSession, args: Arguments) -> None:
    """incrementally refresh the marts from changes to the star schema"""
    _run_consumer(mart_refresh(_create_warehouse(spark, args)), args)


def _rebuild_marts(spark: SparkSession, args: Arguments) -> None:
    """rebuild some or all marts from the full star schema"""
    rebuild_marts(_create_warehouse(spark, args), args.factors)


def _rank(spark: SparkSession, args: Arguments) -> None:
    """rank the top-performing labels of a factor"""
    mart_df = _create_warehouse(spark, args).marts[args.factor].read()
    _write_or_show(rank_factor(mart_df, args.factor, args.size), args)


def _list_errors(spark: SparkSession, args: Arguments) -> None:
    """list recently rejected revenue records"""
    rejected_df = _create_warehouse(spark, args).rejected_revenues.read()
    rejected_df = filter_recent_rows(
        rejected_df, "stg_created_date", args.minutes, now=utc_now()
    )
    _write_or_show(rejected_df.orderBy("source_name", "row_number"), args)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """compact each keyed table's batches into a single snapshot"""
    _create_warehouse(spark, args).compact()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """run a predefined query on a folder of input tables"""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


def _build_option_parser(*names: str, **kwargs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*names, **kwargs)
    return parser


def _parse_ranking_size(text: str) -> int:
    if not MIN_RANKING_SIZE <= int(text) <= MAX_RANKING_SIZE:
        raise argparse.ArgumentTypeError(
            f"must be from {MIN_RANKING_SIZE} to {MAX_RANKING_SIZE}"
        )
    return int(text)


def _parse_count_or_any(text: str) -> int | None:
    return None if text == "any" else int(text)


def _build_service_options(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument(
        "--service", metavar="URL", help=f"its key is in ${API_KEY_VARIABLE}"
    )
    group.add_argument(
        "--recorded", metavar="PATH", help="Parquet table of recorded answers"
    )
    return parser


def _build_lookup_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--full",
        dest="delta",
        action="store_false",
        help="check all revenues, not only changes",
    )
    add("--limit", type=int, help="ask for at most so many titles")
    add(
        "--faults-allowed",
        type=_parse_count_or_any,
        help="failures a worker puts up with, or 'any'",
    )
    add("--workers", type=int, help="how many ask at once; one per core by default")
    add("--file-prefix", help="start of the name under which answers are landed")
    add(
        "--remove-files",
        action="store_true",
        help="remove the answers' files once loaded",
    )
    parser.set_defaults(**asdict(LookupSettings()))
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--database", help="catalog database that gets the marts' views"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> None:
        help_kwargs = {"help": action.__doc__, "description": action.__doc__}
        subparsers.add_parser(name, parents=parents, **help_kwargs).set_defaults(
            action=action
        )

    warehouse = _build_option_parser("warehouse", help="the warehouse folder")
    revenues = _build_option_parser(
        "--revenues", required=True, help="folder in which CSV files arrive"
    )
    details = _build_option_parser(
        "--details", required=True, help="folder in which JSON files arrive"
    )
    watch = _build_option_parser(
        "--watch", nargs="?", const="", metavar="INTERVAL", help="keep running"
    )
    output = _build_option_parser(
        "--output", help=f"write all rows here instead of showing {MAX_DISPLAY_ROWS}"
    )
    size = _build_option_parser(
        "--size", type=_parse_ranking_size, default=DEFAULT_RANKING_SIZE
    )
    part = _build_option_parser("--part", choices=LOADERS, default="star")
    minutes = _build_option_parser("--minutes", type=int, default=RECENT_MINUTES)
    query = _build_option_parser(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    tables = (
        _build_option_parser(f"--{name.replace('_', '-')}", metavar="PATH")
        for name in ADOPTABLE_TABLES
    )
    lookup = _build_lookup_options()
    service = _build_service_options(required=True)
    now = _build_option_parser(
        "--now", action="store_true", help="send one even if nothing has landed"
    )
    factors = _build_option_parser(
        "--factors", nargs="+", choices=ALL_FACTORS, default=ALL_FACTORS
    )
    time_range = (
        _build_option_parser(bound, type=datetime.fromisoformat, help="in UTC")
        for bound in ("start", "end")
    )
    latest_change_wins = _build_option_parser(
        "--latest-change-wins",
        dest="over_staging",
        action="store_false",
        help="for changes that didn't go through this warehouse's staging",
    )

    add_command("adopt", _import_tables, warehouse, *tables)
    add_command(
        "run",
        _run_pipeline,
        warehouse,
        revenues,
        details,
        _build_service_options(False),
        lookup,
        watch,
    )
    add_command("ingest", _ingest, warehouse, revenues, watch)
    add_command("load-details", _load_details, warehouse, details, watch)
    add_command("stage", _stage, warehouse)
    add_command("fetch-details", _fetch_details, warehouse, details, service, lookup)
    add_command("request-lookups", _request_lookups, warehouse, lookup, now, watch)
    add_command("serve-lookups", _serve_lookups, warehouse, details, service, watch)
    add_command("roll-back", _roll_back, warehouse, *time_range)
    add_command("load-star", _load_star, warehouse, part, latest_change_wins, watch)
    add_command(
        "repair-star",
        _repair_star,
        warehouse,
        _build_option_parser("target", help="a new folder"),
    )
    add_command("refresh-marts", _refresh_marts, warehouse, watch)
    add_command("rebuild-marts", _rebuild_marts, warehouse, factors)
    add_command(
        "rank",
        _rank,
        warehouse,
        _build_option_parser("factor", choices=ALL_FACTORS),
        size,
        output,
    )
    add_command("errors", _list_errors, warehouse, minutes, output)
    add_command("compact", _compact, warehouse)
    add_command("query", _run_query, query, _build_option_parser("data_dir"), output)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "service", None) and API_KEY_VARIABLE not in os.environ:
        parser.error(f"--service needs the key in ${API_KEY_VARIABLE}")
    args.action(build_session(args.master), args)
