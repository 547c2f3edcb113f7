"""The command line: one subcommand per job, for ``spark-submit`` or any scheduler. A failed job exits non-zero."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from spintally.functions.times import utc_today
from spintally.plans.archive import run_archive
from spintally.plans.audit import write_run_audit
from spintally.plans.backfill import run_backfill
from spintally.plans.compaction import TARGET_FILE_BYTES, compact_by_listen_date
from spintally.plans.corrections import Corrections, StoredDimension, run_replay
from spintally.plans.daily import RETRIES, run_daily
from spintally.plans.incremental import IncrementalTables
from spintally.plans.ingest import LandedTables, run_ingest
from spintally.plans.metrics import run_metrics
from spintally.plans.migration import migrate_date_layout
from spintally.plans.outputs import MetricTables, Outputs
from spintally.plans.publish import run_publish
from spintally.plans.static_tables import prepare_static_tables
from spintally.plans.validation import run_validation
from spintally.plans.verification import OK, run_verification
from spintally.queries import available_queries, parse_options
from spintally.schemas import SONGS, USERS
from spintally.scratch import temporary_workspaces
from spintally.session import build_session
from spintally.sinks.catalog import register_external_table
from spintally.sinks.notices import Hook, folder_hook, ignore_notice
from spintally.sinks.serving import BatchWriter, make_folder_writer, get_serving_table
from spintally.sinks.status import FAILED, JobFailed, StatusLog
from spintally.sinks.table import Table
from spintally.sources.catalog import infer_and_register, unbound_files
from spintally.sources.dataset import Dimensions
from spintally.sources.inputs import (
    CatalogInputs,
    Inputs,
    LandingInputs,
    register_inputs,
)
from spintally.sources.parquet import scan_dimension_parquet
from spintally.streaming.alerts import SurgeAlerts
from spintally.streaming.chart import TopSongsChart
from spintally.streaming.ingest import IngestFiles, ingest_arriving_files
from spintally.streaming.listeners import ListenerTotals, ListeningSessions
from spintally.streaming.metrics import RefreshMetrics
from spintally.streaming.routing import RouteLatePlays
from spintally.streaming.runtime import DEFAULT_TRIGGER_INTERVAL, read_play_stream
from spintally.streaming.validation import ValidatePlays
from spintally.streaming.windows import GenreWindows

logger = logging.getLogger(__name__)

STREAMS_ONLY_JOBS = {
    "routes": RouteLatePlays,
    "sessions": ListeningSessions,
    "listener-totals": ListenerTotals,
}
ENRICHMENT_JOBS = {
    "validate": ValidatePlays,
    "metrics": RefreshMetrics,
    "windows": GenreWindows,
    "chart": TopSongsChart,
    "alerts": SurgeAlerts,
}


def daily_run(spark: SparkSession, args: Namespace) -> None:
    """Validate, compute the reports, archive and publish for one date, unless another run is alive."""
    outputs = Outputs(spark, args.output_root)
    if args.take_over:
        outputs.lock.declare_dead(args.take_over)
    choices = {
        "hook": _build_notification_hook(spark, args),
        "store": _build_batch_writer(spark, args),
        "resume": args.resume,
    }
    run_daily(
        _build_inputs(spark, args),
        outputs,
        args.run_date,
        args.retries,
        args.retry_delay,
        logger.info,
        **choices,
    )


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Convert CSV exports of users and songs to typed Parquet, and register both tables."""
    tables = (USERS.name, SONGS.name)
    prepare_static_tables(
        spark,
        dict(zip(tables, args.exports)),
        args.output_root,
        dict(zip(tables, args.names)),
    )


def verify(spark: SparkSession, args: Namespace) -> None:
    """Hold the serving table against the archived plays, and fail if any item is missing, orphaned or different."""
    outputs = Outputs(spark, args.output_root)
    findings, outcome = run_verification(
        outputs.archive, outputs.serving, outputs.status, utc_today()
    )
    if args.output:
        findings.write.parquet(args.output)
    if outcome.status == FAILED:
        findings.filter(findings.finding != OK).show()
        raise JobFailed(outcome)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Write the validated plays and the four reject sets."""
    run_validation(
        _build_inputs(spark, args), Outputs(spark, args.output_root), args.run_timestamp
    )


def metrics(spark: SparkSession, args: Namespace) -> None:
    """Write the three reports for one validated date, by default the latest."""
    validated = Table(spark, args.validated, "processed_date")
    run_metrics(
        validated,
        MetricTables(spark, args.metrics),
        StatusLog(spark, args.status),
        args.run_date,
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move one date's validated plays to the archive."""
    run_archive(Outputs(spark, args.output_root), args.run_date)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Upsert one date's genre metrics into the serving table."""
    stored = MetricTables(spark, args.metrics).genre_metrics
    run_publish(
        stored,
        get_serving_table(spark, args.serving),
        StatusLog(spark, args.status),
        args.run_date,
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Compute genre metrics for one arrival date or a range of them."""
    inputs = _build_inputs(spark, args, args.first, args.last or args.first)
    run_backfill(inputs, Outputs(spark, args.output_root), args.first, args.last)


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Take in a delivery of plays: restate the listening days it adds to, and update the totals per listener."""
    tables = IncrementalTables(spark, args.output_root)
    restated = tables.take_in(
        spark.read.parquet(args.plays), _load_dimensions(spark, args)
    )
    logger.info("%d days restated", len(restated))


def correct(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into the stored user or song table."""
    dimension = StoredDimension(
        spark, args.output_root, USERS if args.table == USERS.name else SONGS
    )
    if args.start_from:
        dimension.load(scan_dimension_parquet(spark, args.start_from))
    dimension.merge(spark.read.parquet(args.corrections))


def replay(spark: SparkSession, args: Namespace) -> None:
    """Validate one date's plays again under corrected users and songs, then redo and publish its reports."""
    outputs = Outputs(spark, args.output_root)
    corrections = Corrections(*map(spark.read.parquet, args.corrections))
    changes = run_replay(
        _build_inputs(spark, args).load(spark), corrections, outputs, args.run_date
    )
    logger.info("%d plays changed", changes.count())
    run_metrics(
        outputs.plays_of(args.run_date), outputs.metrics, outputs.status, args.run_date
    )
    run_publish(
        outputs.metrics.genre_metrics, outputs.serving, outputs.status, args.run_date
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Fold a Parquet history of status writes into the audit table, and export it as JSON."""
    write_run_audit(spark.read.parquet(args.writes), args.output_root)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Read landed CSV files into a typed table."""
    run_ingest(
        args.landing_root,
        LandedTables(spark, args.output_root),
        utc_today(),
        args.first,
        args.last,
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Append each newly landed CSV file to a typed table, exactly once."""
    job = IngestFiles(LandedTables(spark, args.output_root))
    files = ingest_arriving_files(
        spark, args.landing_root, **_batch_limit_options(args)
    )
    job.start(files, f"{args.output_root}/_checkpoint", args.every).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a folder in which Parquet files of plays arrive, such as those that watch writes."""
    if args.job in STREAMS_ONLY_JOBS:
        job = STREAMS_ONLY_JOBS[args.job](spark, args.output_root)
    elif args.dimensions:
        job = ENRICHMENT_JOBS[args.job](
            spark, args.output_root, _load_dimensions(spark, args)
        )
    else:
        raise SystemExit(f"the {args.job} job needs --dimensions USERS SONGS")
    feed = read_play_stream(spark, args.feed, **_batch_limit_options(args))
    job.start(feed, f"{args.output_root}/_checkpoint", args.every).awaitTermination()


def register(spark: SparkSession, args: Namespace) -> None:
    """Register the landing folder in the catalog, or take in its new and changed date folders."""
    logger.info(
        "%d date folders read",
        len(infer_and_register(spark, args.landing_root, args.name, args.location)),
    )
    if unbound := unbound_files(spark.table(args.name)).count():
        logger.warning(
            "%d files have fields without a column: see the rows of %s with a raw_line",
            unbound,
            args.name,
        )


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy raw files from YYYY/MM/DD folders to year=/month=/day= folders."""
    logger.info("%s", migrate_date_layout(spark, args.landing_root))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table of small play files into one with a few files per listening day."""
    compacted = Table(spark, args.target, "listen_date")
    logger.info(
        "%d rows compacted",
        compact_by_listen_date(_build_table(spark, args), compacted, args.file_bytes),
    )


def expose(spark: SparkSession, args: Namespace) -> None:
    """Give an output table a catalog name, or bring its list of partitions up to date."""
    register_external_table(_build_table(spark, args), args.name)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data folder, and show its result or write it to a new Parquet folder."""
    chosen = available_queries()[args.name]
    result = chosen(spark, args.data_dir, **parse_options(chosen, dict(args.set)))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spintally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    day = date.fromisoformat

    def command(run: Callable, *required: str) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in required:
            options.add_argument(f"--{name}", required=True)
        return options

    options = _add_input_args(command(daily_run, "output-root"))
    options.add_argument(
        "--run-date", type=day, default=utc_today(), help="default: today in UTC"
    )
    options.add_argument("--retries", type=int, default=RETRIES)
    options.add_argument("--retry-delay", type=float, default=60, metavar="SECONDS")
    options.add_argument(
        "--take-over",
        metavar="RUN_ID",
        help="declare this run dead without waiting for its silence",
    )
    options.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that a dead run of the date finished",
    )
    store = options.add_mutually_exclusive_group()
    hook = options.add_mutually_exclusive_group()
    store.add_argument(
        "--store",
        metavar="MODULE:FUNCTION",
        help="publish through this writer of item batches",
    )
    store.add_argument(
        "--store-folder", metavar="PATH", help="publish one JSON file per item here"
    )
    hook.add_argument(
        "--hook",
        metavar="MODULE:FUNCTION",
        help="call this with the notice of how the run ended",
    )
    hook.add_argument(
        "--notice-folder", metavar="PATH", help="leave that notice here as a JSON file"
    )

    options = command(prepare, "output-root")
    options.add_argument(
        "--exports",
        nargs=2,
        metavar=("USERS", "SONGS"),
        required=True,
        help="CSV locations",
    )
    options.add_argument(
        "--names", nargs=2, metavar=("USERS", "SONGS"), default=[USERS.name, SONGS.name]
    )
    command(verify, "output-root").add_argument(
        "--output", help="write all findings to this new Parquet folder"
    )

    _add_input_args(command(validate, "output-root", "run-timestamp"))
    command(metrics, "validated", "metrics", "status").add_argument(
        "--run-date", type=day
    )
    command(archive, "output-root").add_argument("--run-date", type=day, required=True)
    command(publish, "metrics", "serving", "status").add_argument(
        "--run-date", type=day, required=True
    )

    options = _add_input_args(command(backfill, "output-root"))
    options.add_argument("--first", type=day, required=True)
    options.add_argument("--last", type=day)

    _add_dimension_args(command(deliver, "plays", "output-root"), required=True)

    options = command(correct, "corrections", "output-root")
    options.add_argument("table", choices=[USERS.name, SONGS.name])
    options.add_argument(
        "--start-from",
        metavar="PATH",
        help="first load this raw table, replacing the stored one",
    )

    options = _add_input_args(command(replay, "output-root"))
    options.add_argument(
        "--corrections",
        nargs=2,
        metavar=("USERS", "SONGS"),
        required=True,
        help="Parquet locations",
    )
    options.add_argument("--run-date", type=day, required=True)

    command(audit, "writes", "output-root")

    options = command(ingest, "landing-root", "output-root")
    options.add_argument("--first", type=day)
    options.add_argument("--last", type=day)

    _add_schedule_args(command(watch, "landing-root", "output-root"))
    options = _add_dimension_args(
        _add_schedule_args(command(stream, "feed", "output-root")), required=False
    )
    options.add_argument("job", choices=[*ENRICHMENT_JOBS, *STREAMS_ONLY_JOBS])

    command(register, "landing-root", "name").add_argument(
        "--location", help="where the typed rows are stored"
    )
    command(migrate, "landing-root")
    _add_table_args(command(compact, "target")).add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES
    )
    _add_table_args(command(expose, "name"))

    options = command(query, "data-dir")
    options.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    options.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("OPTION", "VALUE")
    )
    options.add_argument("--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spintally").setLevel(logging.INFO)
    with temporary_workspaces():
        args.run(SparkSession.getActiveSession() or build_session(), args)


def _add_input_args(options: ArgumentParser) -> ArgumentParser:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tables", nargs=3, metavar=("STREAMS", "USERS", "SONGS"), help="catalog names"
    )
    source.add_argument(
        "--landing",
        nargs=3,
        metavar=("ROOT", "USERS", "SONGS"),
        help="CSV plays, Parquet tables",
    )
    source.add_argument(
        "--data-dir",
        help="a folder with streams.parquet, users.parquet and songs.parquet",
    )
    return options


def _add_dimension_args(options: ArgumentParser, required: bool) -> ArgumentParser:
    names = ("USERS", "SONGS")
    options.add_argument(
        "--dimensions",
        nargs=2,
        metavar=names,
        required=required,
        help="Parquet locations",
    )
    return options


def _add_schedule_args(options: ArgumentParser) -> ArgumentParser:
    options.add_argument(
        "--every",
        nargs="?",
        const=DEFAULT_TRIGGER_INTERVAL,
        help="keep running; default: %(const)s",
    )
    options.add_argument(
        "--batch-bytes", help="take at most this many bytes of files per batch"
    )
    return options


def _add_table_args(options: ArgumentParser) -> ArgumentParser:
    options.add_argument("--table", required=True, help="the table's root folder")
    options.add_argument("--partition-by", nargs="*", default=[], metavar="COLUMN")
    return options


def _build_inputs(
    spark: SparkSession,
    args: Namespace,
    first: date | None = None,
    last: date | None = None,
) -> Inputs:
    if args.tables:
        return CatalogInputs(*args.tables)
    return (
        LandingInputs(*args.landing, first, last)
        if args.landing
        else register_inputs(spark, args.data_dir)
    )


def _build_batch_writer(spark: SparkSession, args: Namespace) -> BatchWriter | None:
    if args.store:
        return resolve_name(args.store)
    return make_folder_writer(spark, args.store_folder) if args.store_folder else None


def _build_notification_hook(spark: SparkSession, args: Namespace) -> Hook:
    if args.hook:
        return resolve_name(args.hook)
    return (
        folder_hook(spark, args.notice_folder) if args.notice_folder else ignore_notice
    )


def _load_dimensions(spark: SparkSession, args: Namespace) -> Dimensions:
    return Dimensions.clean(
        *(scan_dimension_parquet(spark, path) for path in args.dimensions)
    )


def _build_table(spark: SparkSession, args: Namespace) -> Table:
    return Table(spark, args.table, args.partition_by)


def _batch_limit_options(args: Namespace) -> dict[str, str]:
    return {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
