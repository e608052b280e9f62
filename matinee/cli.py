"""Film-catalogue preparation and viewing analytics on Apache Spark."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matinee import schemas
from matinee.plans.feeds import extract, history, landing
from matinee.plans.reports import publishing
from matinee.plans.warehouse import (
    deliveries,
    deriving,
    enriching,
    importing,
    loading,
    preparing,
    refreshing,
    upkeep,
)
from matinee.queries import all_queries
from matinee.session import build_session
from matinee.sources import files
from matinee.sources.database import Database
from matinee.sources.feeds import genre_lookup
from matinee.sources.scratch import discarding_scratch
from matinee.sources.service import HttpService
from matinee.sources.stored import StoredTable
from matinee.sources.tables import (
    read_star,
    read_table,
    read_tables,
    register_views,
    stream_table,
)
from matinee.sources.warehouse import Warehouse
from matinee.streaming import dashboards, ingest, viewers

log = logging.getLogger(__name__)

EXIT_FAILURE = 1
MAX_DISPLAY_ROWS = 50

# Maps each streaming job name to its class, its source table and its static lookup tables.
STREAM_JOBS = {
    "sessions": (
        ingest.SessionIngest,
        schemas.WATCH_SESSIONS,
        [schemas.USERS, schemas.MOVIES],
    ),
    "catalogue": (ingest.CatalogueUpsert, schemas.FEED_PAGES, []),
    "panels": (dashboards.DashboardPanels, schemas.WATCH_SESSIONS, [schemas.MOVIES]),
    "live-panels": (
        dashboards.LivePanels,
        schemas.SESSION_UPDATES,
        [schemas.WATCH_SESSIONS, schemas.MOVIES],
    ),
    "hourly-totals": (
        dashboards.HourlyGenreTotals,
        schemas.WATCH_SESSIONS,
        [schemas.MOVIES],
    ),
    "trending": (dashboards.TrendingFilms, schemas.WATCH_SESSIONS, [schemas.MOVIES]),
    "sittings": (viewers.SittingSessioniser, schemas.WATCH_SESSIONS, []),
    "shelves": (viewers.ContinueWatching, schemas.WATCH_SESSIONS, []),
}


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _show_or_save(df: DataFrame, args: Namespace, name: str) -> None:
    if args.output:
        df.write.parquet(f"{args.output}/{name}", mode="overwrite")
    else:
        _show(df)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse)


def _read_star_schema(spark: SparkSession, args: Namespace) -> schemas.StarSchema:
    return (
        read_star(spark, args.input)
        if args.input
        else _get_warehouse(spark, args).read()
    )


def _read_feed_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.landing:
        return landing.get_landing_table(spark, args.landing).read()
    return read_table(spark, args.input, schemas.FEED_PAGES)


def _read_load_input(spark: SparkSession, args: Namespace) -> schemas.StarSchema:
    return (
        preparing.read_prepared(spark, args.csv)
        if args.csv
        else read_star(spark, args.input)
    )


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch the film feeds and the genre list, and show the failed pages that a rerun would retry."""
    service = HttpService(args.base_url, connections=args.connections)
    genres_path = f"{args.output}/{schemas.GENRE_RESPONSES.name}.parquet"
    service.genre_response(spark).write.parquet(genres_path, mode="append")
    table = landing.get_landing_table(spark, f"{args.output}/landing")
    options = {"strict": args.strict, "instalments": args.instalments}
    if args.pages is None:
        landing.land_all_feed_pages(service, args.crawl_date, table, **options)
    else:
        pages = landing.build_crawl_requests(spark, args.crawl_date, args.pages)
        landing.land_feed_pages(service, pages, table, **options)
        if incomplete := landing.find_incomplete_feeds(table, args.crawl_date):
            log.warning(
                "These feeds have more than %d pages: %s.",
                args.pages,
                ", ".join(sorted(incomplete)),
            )
    _show(landing.get_failed_pages(table))


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the raw film table from feed pages and save it as CSV for each crawl."""
    extract.extract_catalogue(
        _read_feed_pages(spark, args), args.output, args.genre_ids, args.strict
    )


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Clean the films and save them with the users and sessions as three CSV folders."""
    if args.extract:
        raw_movies = extract.read_extract(spark, args.extract)
    else:
        raw_movies = read_table(spark, args.input, schemas.RAW_MOVIES)
    genres = None
    if "genre_ids" in raw_movies.columns:
        genres = genre_lookup(read_table(spark, args.input, schemas.GENRE_RESPONSES))
    users, sessions = read_tables(
        spark, args.input, schemas.USERS, schemas.WATCH_SESSIONS
    )
    preparing.prepare_star(raw_movies, users, sessions, args.output, genres)


def _load(spark: SparkSession, args: Namespace) -> int:
    """Overwrite the warehouse tables. Exits with 1 if the load is rejected because of invalid rows."""
    star = _read_load_input(spark, args)
    warehouse = _get_warehouse(spark, args)
    if args.quarantine:
        _show(loading.load_star_quarantine(star, warehouse, args.quarantine))
        return 0
    load_result = loading.load_star(star, warehouse)
    _show(load_result)
    return 0 if load_result.first().loaded else EXIT_FAILURE


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Reload the relational database at MATINEE_JDBC_URL with the valid rows."""
    loading.load_database(
        _read_load_input(spark, args), Database.from_environment(spark)
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish all standard reports, or the named ones."""
    names = args.names or publishing.REPORT_NAMES
    _show(
        publishing.publish_reports(_read_star_schema(spark, args), args.output, names)
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Extract, transform, load and report. Reuse the output folder to resume an interrupted run."""
    users, sessions = read_tables(
        spark, args.input, schemas.USERS, schemas.WATCH_SESSIONS
    )
    pages = _read_feed_pages(spark, args)
    warehouse = _get_warehouse(spark, args)
    _show(refreshing.refresh_warehouse(pages, users, sessions, warehouse, args.output))


def _apply_session_updates(spark: SparkSession, args: Namespace) -> None:
    """Upsert session_updates into the warehouse's sessions and refresh their daily totals."""
    warehouse = _get_warehouse(spark, args)
    deliveries.upsert_sessions(
        warehouse.sessions, read_table(spark, args.input, schemas.SESSION_UPDATES)
    )
    deliveries.refresh_daily_totals(
        deliveries.get_daily_totals_table(warehouse), warehouse.sessions
    )
    warehouse.attach()


def _merge_catalogue(spark: SparkSession, args: Namespace) -> None:
    """Merge raw_movies into the warehouse's films."""
    warehouse = _get_warehouse(spark, args)
    deliveries.upsert_catalogue(
        warehouse.movies, read_table(spark, args.input, schemas.RAW_MOVIES)
    )
    warehouse.attach()


def _update(spark: SparkSession, args: Namespace) -> None:
    """Merge raw_movies and session_updates into the warehouse, and republish all reports."""
    raw_movies, updates = read_tables(
        spark, args.input, schemas.RAW_MOVIES, schemas.SESSION_UPDATES
    )
    _show(
        upkeep.report_after_deliveries(
            _get_warehouse(spark, args), raw_movies, updates, args.output
        )
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing labels and calendar names in the warehouse."""
    deriving.backfill_derived_columns(_get_warehouse(spark, args))


def _erase(spark: SparkSession, args: Namespace) -> int:
    """Erase account ids missing from the input users table. Exits with 1 if old folders still contain any."""
    warehouse = _get_warehouse(spark, args)
    erasure = upkeep.erase_closed_accounts(
        warehouse.sessions, read_table(spark, args.input, schemas.USERS)
    )
    warehouse.attach()
    for folder in erasure.folders_to_remove:
        log.error("Remove %s to finish the erasure.", folder)
    return EXIT_FAILURE if erasure.folders_to_remove else 0


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the superseded folders of a warehouse or a streaming job, which can be removed."""
    for name in files.list_child_names(spark, args.folder):
        for folder in StoredTable(spark, f"{args.folder}/{name}", {}).unused_folders():
            print(folder)


def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Apply crawls to the stored history of titles and ratings."""
    history.update_catalogue_history(_read_feed_pages(spark, args), args.output)


def _import_sessions(spark: SparkSession, args: Namespace) -> None:
    """Parse session_lines into a typed table and quarantine invalid lines."""
    lines = read_table(spark, args.input, schemas.SESSION_LINES)
    _show(importing.import_session_csv(lines, args.output).groupBy("problem").count())


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Publish the denormalised session table, overwriting the months present in the input."""
    enriching.enrich_sessions(_read_star_schema(spark, args), args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its tables as files arrive. Reuse the output folder to resume it."""
    job_class, source_table, static_tables = STREAM_JOBS[args.job]
    job = job_class(
        spark,
        f"{args.output}/{args.job}",
        *read_tables(spark, args.input, *static_tables),
    )
    job.start(
        stream_table(spark, args.input, source_table), args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or save it as Parquet."""
    _show_or_save(all_queries()[args.name].run(spark, args.input), args, args.name)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement over movies, users and watch_sessions, and show or save the result."""
    star = _read_star_schema(spark, args)
    register_views(star)
    for name in STREAM_JOBS.keys() & (
        files.list_child_names(spark, args.streams) if args.streams else ()
    ):
        job_class, _, static_tables = STREAM_JOBS[name]
        job = job_class(
            spark,
            f"{args.streams}/{name}",
            *(getattr(star, table.name) for table in static_tables),
        )
        job.register_views(name.replace("-", "_"))
    _show_or_save(spark.sql(args.statement), args, "result")


_OPTIONS = {
    "--input": {"help": "folder that holds the input tables as <table>.parquet"},
    "--output": {"help": "folder under which the job writes"},
    "--warehouse": {"help": "folder of the three stored tables"},
    "--database": {
        "help": "their database name in Spark's catalog",
        "default": "viewing",
    },
    "--streams": {
        "help": "output folder of streaming jobs, whose results become views"
    },
    "--csv": {"help": "output folder of the transform job"},
    "--landing": {
        "help": "landing table of the fetch job, to use in place of feed_pages"
    },
    "--extract": {"help": "CSV extract to use in place of the input's raw_movies"},
    "--quarantine": {
        "help": "load the valid rows and set the others aside in this folder"
    },
    "--strict": {
        "help": "stop if any page has no usable response",
        "action": "store_true",
    },
    "--genre-ids": {
        "help": "keep genre ids, so that films get true genres",
        "action": "store_true",
    },
    "--base-url": {"help": "address of the film service"},
    "--pages": {"help": "pages per feed; default: all", "type": int},
    "--connections": {"help": "requests at a time", "type": int, "default": 8},
    "--instalments": {
        "help": "times to save during a crawl",
        "type": int,
        "default": 1,
    },
    "--crawl-date": {
        "help": "default: today",
        "type": date.fromisoformat,
        "default": date.today(),
    },
    "--every": {
        "help": "keep running with a batch at this interval, such as '5 minutes'"
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matinee", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        required: str = "",
        one_of: str = "",
        optional: str = "",
    ) -> argparse.ArgumentParser:
        """Add a subcommand with its required and optional flags. Exactly one ``one_of`` flag must be given."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in required.split():
            subparser.add_argument(flag, required=True, **_OPTIONS[flag])
        exclusive_group = (
            subparser.add_mutually_exclusive_group(required=True) if one_of else None
        )
        for flag in one_of.split():
            exclusive_group.add_argument(flag, **_OPTIONS[flag])
        for flag in optional.split():
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    io_flags = "--input --output"
    star_source_flags = "--input --warehouse"
    crawl_flags = "--pages --crawl-date --connections --instalments --strict"
    add_command("fetch", _fetch, "--base-url --output", optional=crawl_flags)
    add_command(
        "extract",
        _extract,
        "--output",
        one_of="--input --landing",
        optional="--genre-ids --strict",
    )
    add_command("transform", _transform, io_flags, optional="--extract")
    add_command(
        "load",
        _load,
        "--warehouse",
        one_of="--input --csv",
        optional="--database --quarantine",
    )
    add_command("load-database", _load_database, one_of="--input --csv")
    report_parser = add_command(
        "report", _report, "--output", one_of=star_source_flags, optional="--database"
    )
    report_parser.add_argument(
        "names", nargs="*", help=", ".join(publishing.REPORT_NAMES)
    )
    add_command(
        "refresh",
        _refresh,
        "--input --warehouse --output",
        optional="--database --landing",
    )
    add_command(
        "deliver", _apply_session_updates, "--input --warehouse", optional="--database"
    )
    add_command(
        "merge-catalogue",
        _merge_catalogue,
        "--input --warehouse",
        optional="--database",
    )
    add_command(
        "update", _update, "--input --warehouse --output", optional="--database"
    )
    add_command("backfill", _backfill, "--warehouse", optional="--database")
    add_command("erase", _erase, "--input --warehouse", optional="--database")
    add_command("unused", _list_unused_folders).add_argument("folder")
    add_command("history", _update_history, "--output", one_of="--input --landing")
    add_command("import-sessions", _import_sessions, io_flags)
    add_command(
        "enrich", _enrich, "--output", one_of=star_source_flags, optional="--database"
    )
    add_command("stream", _stream, io_flags, optional="--every").add_argument(
        "job", choices=STREAM_JOBS
    )
    add_command(
        "sql", _sql, one_of=star_source_flags, optional="--database --output --streams"
    ).add_argument("statement")

    query_parser = add_command("query", _query, "--input", optional="--output")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:28}{query.purpose}" for name, query in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with discarding_scratch(spark):
            return args.run(spark, args) or 0
    except (
        landing.MissingPagesError,
        preparing.WrongColumnsError,
        refreshing.PrimaryKeyViolationError,
    ) as error:
        log.error("%s", error)
        return EXIT_FAILURE
