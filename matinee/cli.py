"""CLI entry point: ``python -m matinee``, or ``spark-submit matinee/__main__.py`` on a cluster."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee import plans
from matinee.data import FilmData
from matinee.operators.collaborative import METHODS
from matinee.operators.plot import STANDARD_SCORING, TEXTBOOK_SCORING
from matinee.operators.presentation import render_reports, report_lines
from matinee.operators.similarity import SIMILARITIES
from matinee.plans.inputs import read_targets
from matinee.plans.preparation import prepare_inputs
from matinee.plans.program import PipelineRun
from matinee.recommend import Settings
from matinee.session import build_session
from matinee.sources.files import (
    FILE_NAMES,
    InputError,
    RawFiles,
    read_word_list,
    create_word_list,
)
from matinee.sources.filesystem import SharedPath
from matinee.sources.scratch import scratch_scope
from matinee.sources.sinks import export
from matinee.sources.store import TableStore
from matinee.streaming.activity import LiveRatingSessions, LiveTrendingItems
from matinee.streaming.ingest import RatingIngest
from matinee.streaming.job import IncrementalJob, read_inbox
from matinee.streaming.plots import LivePlotTermCounts
from matinee.streaming.users import (
    LiveSeeds,
    LiveSimilarities,
    LiveTopRatedLists,
    LiveUserStats,
)
from matinee.streaming.votes import LiveVoteHistograms

_RATINGS_ONLY_STREAMS = {
    "user_stats": LiveUserStats,
    "trending_items": LiveTrendingItems,
    "rating_sessions": LiveRatingSessions,
}
_STREAMS_WITH_FILM_DATA = {
    "user_seeds": LiveSeeds,
    "top_rated_lists": LiveTopRatedLists,
    "vote_histograms": LiveVoteHistograms,
    "plot_term_counts": LivePlotTermCounts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            args.command(spark, args)
    except InputError as error:
        print(f"matinee: {error}", file=sys.stderr)
        return 2
    return 0


def _run_recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in filter(None, (args.report, args.export)):
        if SharedPath(spark, path).exists():
            raise InputError(f"{path} exists already")
    if args.targets_file:
        targets = read_word_list(spark, args.targets_file, "target_id")
    else:
        targets = create_word_list(spark, args.targets, "target_id")
    stop_words = (
        read_word_list(spark, args.stop_words, "word") if args.stop_words else None
    )
    settings = Settings(
        n_seeds=args.seeds,
        plot_scoring=TEXTBOOK_SCORING if args.textbook_plots else STANDARD_SCORING,
        similarity=args.similarity,
        method=args.method,
        n_neighbors=args.neighbors,
        min_votes=args.min_votes,
    )
    files = RawFiles(spark, args.input, dict(args.file))
    run = PipelineRun(files, targets, args.output, stop_words, settings, args.resume)
    recommendations = run.publish()
    if args.export:
        export(recommendations, args.export, args.format)
    if args.report:
        reports = render_reports(report_lines(recommendations, run.data().catalog))
        export(reports.select("report"), args.report, "text")
    print(f"{recommendations.count()} recommendations are published in {args.output}")


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    prepare_inputs(RawFiles(spark, args.input, dict(args.file)), args.output).show()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job: Callable[..., DataFrame] = plans.get_table_jobs()[args.name]
    is_stateful = "output" in inspect.signature(job).parameters
    kwargs = {"output": f"{args.output}/{args.name}_files"} if is_stateful else {}
    result = TableStore(spark, args.output).publish(
        args.name, job(spark, args.tables, **kwargs)
    )
    print(f"{result.count()} rows are published as '{args.name}' in {args.output}")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _create_streaming_job(TableStore(spark, args.output), args.name, args.tables)
    stream = read_inbox(spark, args.inbox, job.source, args.files_per_batch)
    if args.every:
        job.start(stream, args.every)
        spark.streams.awaitAnyTermination()
    else:
        print(f"caught up: {job.catch_up(stream).count()} rows in {args.output}")


def _create_streaming_job(
    store: TableStore, name: str, tables_dir: str | None
) -> IncrementalJob | RatingIngest:
    if name == "ratings_ingest":
        return RatingIngest(store.spark, store.folder)
    if name in _RATINGS_ONLY_STREAMS:
        return _RATINGS_ONLY_STREAMS[name](store)
    if tables_dir is None:
        raise InputError(f"the stream '{name}' needs --tables")
    if name == "target_similarities":
        return LiveSimilarities(store, read_targets(store.spark, tables_dir))
    data = FilmData.from_tables(store.spark, tables_dir).stored("catalog", "links")
    return _STREAMS_WITH_FILM_DATA[name](store, data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "matinee", description="Film recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    raw_files_parser = argparse.ArgumentParser(add_help=False)
    raw_files_parser.add_argument(
        "input", help=f"folder with {', '.join(FILE_NAMES.values())}"
    )
    raw_files_parser.add_argument(
        "output", help="folder in which the result is published"
    )
    raw_files_parser.add_argument(
        "--file",
        action="append",
        default=[],
        type=_parse_file_override,
        metavar="INPUT=NAME",
        help="another name for an input file, as in ratings=ratings_2024.csv",
    )

    recommend_parser = subparsers.add_parser(
        "recommend",
        parents=[raw_files_parser],
        help="make the four lists for some users",
    )
    recommend_parser.set_defaults(command=_run_recommend)
    _add_recommend_options(recommend_parser)

    prepare_parser = subparsers.add_parser(
        "prepare",
        parents=[raw_files_parser],
        help="store clean tables and account for every row",
    )
    prepare_parser.set_defaults(command=_run_prepare)

    jobs = plans.get_table_jobs()
    job_parser = subparsers.add_parser(
        "job",
        help="run one job on a folder of raw Parquet tables",
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument(
        "name", choices=jobs, metavar="name", help="one of the jobs below"
    )
    job_parser.add_argument("tables", help="folder of raw Parquet tables")
    job_parser.add_argument("output", help="folder in which the result is published")

    stream_parser = subparsers.add_parser(
        "stream", help="keep a result current as Parquet files arrive"
    )
    stream_parser.set_defaults(command=_run_stream)
    other_streams = ["ratings_ingest", "target_similarities"]
    stream_parser.add_argument(
        "name",
        choices=[*other_streams, *_RATINGS_ONLY_STREAMS, *_STREAMS_WITH_FILM_DATA],
    )
    stream_parser.add_argument(
        "inbox", help="folder in which raw ratings or feed lines arrive"
    )
    stream_parser.add_argument(
        "output", help="folder for the result and the job's progress"
    )
    stream_parser.add_argument(
        "--tables", help="folder of the raw Parquet tables that stand still"
    )
    stream_parser.add_argument(
        "--every", help="keep running with this batch interval, as in '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def _add_recommend_options(parser: argparse.ArgumentParser) -> None:
    defaults = Settings()
    targets_group = parser.add_mutually_exclusive_group(required=True)
    targets_group.add_argument("--targets", nargs="+", metavar="USER_ID")
    targets_group.add_argument(
        "--targets-file", help="text file with one user id per line"
    )
    parser.add_argument(
        "--resume", action="store_true", help="keep what a stopped run finished"
    )
    parser.add_argument(
        "--stop-words", help="text file with one word per line; default: English"
    )
    parser.add_argument(
        "--seeds", type=int, default=defaults.n_seeds, help="favorites per user"
    )
    parser.add_argument(
        "--textbook-plots", action="store_true", help="use textbook TF-IDF"
    )
    parser.add_argument(
        "--similarity", choices=SIMILARITIES, default=defaults.similarity
    )
    parser.add_argument("--method", choices=METHODS, default=defaults.method)
    parser.add_argument("--neighbors", type=int, default=defaults.n_neighbors)
    parser.add_argument("--min-votes", type=int, default=defaults.min_votes)
    parser.add_argument("--report", help="new folder for a readable report per user")
    parser.add_argument(
        "--export", help="new folder for a copy of the lists as plain files"
    )
    parser.add_argument("--format", choices=["csv", "json", "parquet"], default="csv")


def _parse_file_override(text: str) -> tuple[str, str]:
    input_name, _, file_name = text.partition("=")
    if input_name not in FILE_NAMES or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(FILE_NAMES)}, '=' and a name"
        )
    return input_name, file_name
