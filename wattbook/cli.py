"""Command-line interface for the jobs and queries, run with `python -m wattbook` or `spark-submit`."""

import argparse
import inspect
import logging
import re
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.functions.clock import utc_now
from wattbook.operators.selection import LoadWindow
from wattbook.operators.spans import Span, get_data_span
from wattbook.plans import loads, maintenance, outlook
from wattbook.plans.analyst import run_query
from wattbook.plans.archive import archive_documents
from wattbook.plans.derive import derive
from wattbook.plans.gaps import repair_gaps
from wattbook.plans.history import write_history
from wattbook.plans.ingest import ingest_pages
from wattbook.plans.report import get_latest_report_path, publish_report
from wattbook.plans.runs import Run
from wattbook.plans.transform import transform
from wattbook.queries.catalog import read_only_queries, get_docstring_summary
from wattbook.schemas import API_PAGES, DATASETS, DEMAND, TAKEN_FILES, Dataset
from wattbook.session import session_builder
from wattbook.sources import folders
from wattbook.sources.bronze import Archive, Bronze
from wattbook.sources.exports import export_csv
from wattbook.sources.inputs import Inputs, table_path
from wattbook.sources.store import Store
from wattbook.streaming import monitors, readers
from wattbook.streaming import tables as table_streams
from wattbook.streaming.arrivals import WatchOptions, get_file_lateness
from wattbook.streaming.batches import Source, StreamOptions

EXIT_STOPPED_EARLY = 1
EXIT_REFUSED = 2

_STORE_CREATING_COMMANDS = {
    "ingest",
    "refresh",
    "backfill",
    "load",
    "stream",
    "rebuild",
    "history",
}
_STREAMS = {
    "documents": table_streams.stream_documents,
    "metrics": table_streams.stream_metrics,
    "daily-demand": table_streams.stream_daily_demand,
    "reject-rate": monitors.stream_reject_rate,
    "fetch-progress": monitors.stream_fetch_progress,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s %(message)s")
    logging.getLogger("wattbook").setLevel(logging.INFO)
    spark = spark or session_builder(f"wattbook {args.command}").getOrCreate()
    try:
        return args.handler(_open_store(spark, args), args) or 0
    except (ValueError, AnalysisException) as error:
        print(f"wattbook: {error}", file=sys.stderr)
        return EXIT_REFUSED


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattbook", description="Hourly grid demand and generation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    common = _make_shared_option(
        "--store", required=True, help="root folder of the store"
    )
    common.add_argument(
        "--base",
        help="folder of existing tables to carry on from; the store remembers it",
    )
    common.add_argument("--run-id", help="reuse the id of a run that stopped")
    common.add_argument(
        "--code-version", default="unknown", help="recorded in the ledger"
    )
    inputs = _make_shared_option(
        "--inputs",
        required=True,
        help="folder of input tables: api_pages, the two feeds, grid_regions",
    )
    dataset = _make_shared_option(
        "--dataset",
        choices=[ds.name for ds in DATASETS],
        help="only this one (default: both)",
    )
    out = _make_shared_option(
        "--out", required=True, help="folder that the report's editions go to"
    )
    now = _make_shared_option(
        "--now",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="in ISO form (default: the clock)",
    )
    incremental = _make_shared_option(
        "--incremental",
        action="store_true",
        help="recompute only the metrics of changed months",
    )
    until = _make_shared_option(
        "--until",
        type=datetime.fromisoformat,
        help="where windows end (default: after the newest hour)",
    )

    def add_command(
        name: str, handler: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common, *options], help=get_docstring_summary(handler)
        )
        subparser.description = inspect.getdoc(handler)
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("ingest", _ingest, inputs, dataset)
    add_command("transform", _transform, dataset)
    add_command("derive", _derive, incremental)
    add_command("report", _report, inputs, out, until)
    add_command("refresh", _refresh, inputs, out, now, incremental)

    backfill = add_command("backfill", _backfill, inputs, now)
    backfill.add_argument(
        "--months",
        type=int,
        default=policy.BACKFILL_MONTHS,
        help="default: %(default)s",
    )

    load = add_command("load", _load, inputs, dataset, incremental)
    load.add_argument(
        "--first",
        type=_validate_hour_arg,
        required=True,
        help="first UTC hour, YYYY-MM-DDTHH",
    )
    load.add_argument(
        "--last", type=_validate_hour_arg, required=True, help="last UTC hour, included"
    )

    grace = _make_shared_option(
        "--grace-days",
        type=int,
        default=WatchOptions.grace_days,
        help="until an arrival folder closes",
    )
    add_command("late-files", _show_late_files, grace)
    stream = add_command("stream", _stream, grace)
    stream.add_argument(
        "job",
        nargs="?",
        default="documents",
        choices=_STREAMS,
        help="default: %(default)s",
    )
    stream.add_argument(
        "--inputs",
        help="folder whose tables are folders that files arrive in; not for documents",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, like '5 minutes' (default: catch up and stop)",
    )
    stream.add_argument(
        "--by-arrival",
        action="store_true",
        help="list only the open arrival folders of --inputs",
    )
    stream.add_argument(
        "--sweep-every",
        type=int,
        metavar="N",
        help="list closed folders too in every Nth batch",
    )
    stream.add_argument(
        "--files-at-once",
        type=int,
        default=WatchOptions.files_at_once,
        help="in a portion of a backlog",
    )

    rebuild = add_command("rebuild", _rebuild)
    rebuild.add_argument(
        "--bronze", help="landing zone to read (default: the store's own)"
    )
    add_command("repair", _repair)
    add_command("history", _rebuild_history, inputs)
    add_command("compact", _compact)
    open_from = _make_shared_option(
        "--open-from",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="default: today",
    )
    add_command("compact-logs", _compact_logs, open_from)
    add_command("fill-gaps", _fill_gaps, inputs)
    add_command("outlook", _outlook, inputs)
    origin = _make_shared_option(
        "--origin",
        type=datetime.fromisoformat,
        help="of a kept forecast (default: the newest)",
    )
    add_command("scorecard", _scorecard, inputs, origin).add_argument(
        "--out", help="write all rows there as CSV"
    )
    add_command("superseded", _list_superseded)
    add_command("checksum", _checksum).add_argument(
        "table", help="the name of one of the five tables"
    )

    pack = add_command("pack", _pack)
    pack.add_argument(
        "--files", help="folder of loose documents (default: the store's own)"
    )
    pack.add_argument(
        "--archive",
        help="folder to pack them into (default: the store's own, which transform replays)",
    )

    queries = read_only_queries()
    query = add_command("query", _query, inputs, until)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name:25} {get_docstring_summary(func)}" for name, func in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument("--regions", nargs="+", help="only these of the listed regions")
    query.add_argument(
        "--out",
        help="write all rows to this new folder as CSV (default: show the first)",
    )
    window_group = query.add_mutually_exclusive_group()
    window_group.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="whole UTC days",
    )
    window_group.add_argument(
        "--preset",
        choices=policy.PRESET_DAYS,
        help="a window that ends with the newest stored hour",
    )

    add_command("sql", _sql).add_argument("text", help="one SELECT or WITH query")
    return parser


def _ingest(store: Store, args: Namespace) -> int:
    """Ingest fetched API pages, removing the echoed secret. Exits with 1 if any run stopped early."""
    runs_df = ingest_pages(
        store,
        Inputs(store.spark, args.inputs).pages,
        _select_datasets(args),
        args.code_version,
    )
    stage_counts = dict(runs_df.groupBy("stage").count().collect())
    print(
        f"{stage_counts.get('ingest', 0)} runs complete, {stage_counts.get('ingest_failed', 0)} stopped early"
    )
    return EXIT_STOPPED_EARLY if "ingest_failed" in stage_counts else 0


def _transform(store: Store, args: Namespace) -> None:
    """Merge all bronze data into the tables and quarantine malformed records."""
    transform(store, _make_run(args), _select_datasets(args))


def _derive(store: Store, args: Namespace) -> None:
    """Recompute renewable share, net load and ramp."""
    derive(store, _make_run(args), args.incremental)


def _report(store: Store, args: Namespace) -> None:
    """Publish the marts as JSON and print the path of the new report."""
    publish_report(
        store,
        Inputs(store.spark, args.inputs).regions,
        args.out,
        _make_run(args),
        args.until,
    )
    print(get_latest_report_path(store.spark, args.out))


def _refresh(store: Store, args: Namespace) -> None:
    """Load new and possibly revised records from the feeds, then derive metrics and publish the report."""
    inputs = Inputs(store.spark, args.inputs)
    loads.refresh(
        store,
        inputs.feed(),
        inputs.regions,
        args.out,
        args.now,
        _make_run(args),
        args.incremental,
    )
    print(get_latest_report_path(store.spark, args.out))


def _backfill(store: Store, args: Namespace) -> None:
    """Backfill the calendar months before the current one from the feeds, then derive metrics."""
    inputs = Inputs(store.spark, args.inputs)
    loads.backfill(
        store, inputs.feed(), inputs.regions, args.now, args.months, _make_run(args)
    )


def _load(store: Store, args: Namespace) -> None:
    """Load one window of hours from the feeds, then derive metrics."""
    inputs = Inputs(store.spark, args.inputs)
    window = LoadWindow(args.first, args.last)
    loads.load_windows(
        store,
        inputs.feed(),
        inputs.regions,
        [window],
        _make_run(args),
        args.incremental,
        _select_datasets(args),
    )


def _stream(store: Store, args: Namespace) -> None:
    """Run a streaming job that processes only new data."""
    _STREAMS[args.job](
        store,
        _build_stream_source(store, args),
        StreamOptions(args.every, args.code_version),
    ).awaitTermination()


def _show_late_files(store: Store, args: Namespace) -> None:
    """Show each stream's files that arrived after their folder's grace period, longest delay first."""
    for log in store.logs:
        if log.spec is TAKEN_FILES:
            _show(
                get_file_lateness(log, WatchOptions(args.grace_days))
                .filter("late")
                .orderBy(F.desc("days_behind"), "path")
            )


def _rebuild(store: Store, args: Namespace) -> None:
    """Rebuild the tables from a landing zone alone, replacing their contents."""
    loads.rebuild(
        store,
        Bronze(store.spark, args.bronze) if args.bronze else store.bronze,
        _make_run(args),
    )


def _repair(store: Store, _: Namespace) -> None:
    """Migrate stored rows to the current schema and quality flag rules."""
    print(f"{maintenance.repair_flags(store).count()} rows have new flags")
    maintenance.migrate_flags_column(store.demand)


def _rebuild_history(store: Store, args: Namespace) -> None:
    """Rebuild the history table from the feeds, with every version of each hourly value and its validity period."""
    print(
        f"{write_history(store, Inputs(store.spark, args.inputs).feed())} versions written"
    )


def _compact(store: Store, _: Namespace) -> None:
    """Compact all patches into their month partitions to avoid merging on read."""
    for table in (store.demand, store.fuelmix, store.metrics, store.daily_demand):
        print(f"{table.spec.name}: {len(table.fold(everything=True))} months rewritten")


def _compact_logs(store: Store, args: Namespace) -> None:
    """Compact the small log files of closed days."""
    for result in maintenance.compact_logs(store, args.open_from):
        print(
            f"{result.log_name}: {result.files_before} files before, {result.files_after} after"
        )


def _fill_gaps(store: Store, args: Namespace) -> None:
    """Fill missing hours from the feeds and show the windows that need refetching."""
    repair_gaps(store, Inputs(store.spark, args.inputs).feed(), _make_run(args))
    _show(store.refetch_windows.read().orderBy(*store.refetch_windows.spec.key))


def _outlook(store: Store, args: Namespace) -> None:
    """Forecast the coming week's demand, save the forecast and print its origin."""
    print(
        outlook.save_forecast(store, Inputs(store.spark, args.inputs).regions)
        or "the store holds no demand"
    )


def _scorecard(store: Store, args: Namespace) -> None:
    """Score a saved forecast against the actuals available in the demand feed."""
    scores_df = outlook.score_forecast(
        store, Inputs(store.spark, args.inputs).feed(DEMAND), args.origin
    )
    if args.out:
        export_csv(scores_df, args.out)
    else:
        _show(scores_df.orderBy("lead_hours", "region"))


def _checksum(store: Store, args: Namespace) -> None:
    """Print a table's row count and content checksum."""
    print(*maintenance.compute_table_checksum(store, args.table).first())


def _pack(store: Store, args: Namespace) -> None:
    """Archive newly landed document files and show those that were not archived."""
    archive = (
        Archive(store.spark, args.archive) if args.archive else store.bronze.archive
    )
    _show(archive_documents(args.files or store.bronze.files_folder, archive))


def _list_superseded(store: Store, _: Namespace) -> None:
    """List the table folders that are no longer read, for use in storage retention rules."""
    monthly_tables = (
        store.demand,
        store.fuelmix,
        store.metrics,
        store.daily_demand,
        store.history,
    )
    for table in (*monthly_tables, store.refetch_windows, *store.logs):
        for folder in table.superseded():
            print(folder)


def _query(store: Store, args: Namespace) -> None:
    """Run a predefined query on the store's current tables."""
    query = read_only_queries()[args.name]
    tables = store.with_inputs(args.inputs).only(args.regions).until(args.until)
    params = inspect.signature(query).parameters
    kwargs = {}
    if "regions" in params and params["regions"].default is inspect.Parameter.empty:
        if not args.regions:
            raise ValueError(f"{args.name} needs --regions")
        kwargs["regions"] = args.regions
    if args.days or args.preset:
        if "span" not in params:
            raise ValueError(f"{args.name} takes no window")
        kwargs["span"] = _resolve_span(tables, args)
    if "output" in params:
        if not args.out:
            raise ValueError(f"{args.name} needs --out")
        query(store.spark, tables, output=args.out, **kwargs)
    elif args.out:
        export_csv(query(store.spark, tables, **kwargs), args.out)
    else:
        _show(query(store.spark, tables, **kwargs))


def _sql(store: Store, args: Namespace) -> None:
    """Run one read-only SQL query against the store's five tables."""
    _show(run_query(store, args.text))


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    """Open the store, which must exist unless the command can create it.

    Otherwise a mistyped path would read as an empty store, and `report` would publish that over the real report.
    """
    store = Store(spark, args.store, args.base)
    if args.command not in _STORE_CREATING_COMMANDS and not folders.exists(
        spark, store.root
    ):
        raise ValueError(f"there is no store at {store.root}")
    return store


def _build_stream_source(store: Store, args: Namespace) -> Source | WatchOptions:
    watch_options = WatchOptions(args.grace_days, args.sweep_every, args.files_at_once)
    datasets = [DEMAND] if args.job == "daily-demand" else DATASETS
    if args.job == "documents":
        return watch_options
    if not args.inputs:
        raise ValueError(f"the {args.job} stream needs --inputs")
    if args.job == "fetch-progress":
        if args.by_arrival:
            return readers.watched_pages(args.inputs, watch_options)
        return readers.read_table_stream(
            store.spark, API_PAGES, table_path(args.inputs, API_PAGES)
        )
    if args.by_arrival:
        return readers.watched_feeds(args.inputs, datasets, watch_options)
    return readers.read_input_feeds_stream(store.spark, args.inputs, datasets)


def _make_shared_option(flag: str, **kwargs) -> argparse.ArgumentParser:
    """Build a parent parser for an option shared by several commands."""
    parent = argparse.ArgumentParser(add_help=False)
    parent.add_argument(flag, **kwargs)
    return parent


def _validate_hour_arg(text: str) -> str:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}", text):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form YYYY-MM-DDTHH")
    return text


def _make_run(args: Namespace) -> Run:
    return (
        Run(args.run_id, args.code_version)
        if args.run_id
        else Run(code_version=args.code_version)
    )


def _select_datasets(args: Namespace) -> list[Dataset]:
    return [dataset for dataset in DATASETS if args.dataset in (None, dataset.name)]


def _resolve_span(tables: Inputs, args: Namespace) -> Span:
    if args.days:
        return Span.of_days(*args.days)
    return get_data_span(tables.demand, tables.anchor).last_days(
        policy.PRESET_DAYS[args.preset]
    )


def _show(df: DataFrame) -> None:
    df.show(policy.SQL_ROW_LIMIT, truncate=False)
