"""Count triangles in edge lists, and run the analyses and streams that build on them."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from wedgework.jobs import text_files
from wedgework.operators.graph import Graph
from wedgework.plans.catalog import QUERIES
from wedgework.session import session_builder
from wedgework.sources import text_folders
from wedgework.sources.files import HadoopPath
from wedgework.streaming import alerts, daily_triangles, edge_files, feed, live_graph

FILE_JOBS = {
    "annotate": text_files.annotate_degrees,
    "count-annotated": text_files.count_annotated,
    "count-in-stages": text_files.count_in_two_stages,
    "count": text_files.count_directly,
}

STREAMS = {
    "edge-files": edge_files.ingest_edge_files,
    "degrees": live_graph.track_degrees,
    "vertex-triangles": live_graph.track_vertex_triangles,
    "triangle-count": live_graph.count_triangles,
    "triangle-estimate": live_graph.estimate_triangles,
    "daily-triangles": daily_triangles.count_daily_triangles,
    "wedge-closures": alerts.flag_wedge_closures,
    "follower-bursts": alerts.flag_follower_bursts,
    "returned-follows": alerts.flag_returned_follows,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    try:
        command(session_builder().getOrCreate(), **arguments)
    except (OSError, ValueError, PySparkException) as error:
        print(f"wedgework: {error}", file=sys.stderr)
        return 1
    return 0


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str, keep: str | None
) -> None:
    """Run a predefined query on a directory of tables and write the result as Parquet."""
    query = QUERIES[name]
    if keep and not _has_parameter(query, "output_dir"):
        raise ValueError(f"{name} makes nothing to keep besides its result")

    def write_result(staging_dir: HadoopPath) -> None:
        result = query(spark, data_dir, keep) if keep else query(spark, data_dir)
        text_folders.write_parquet(result, staging_dir)

    text_folders.publish(HadoopPath(spark, output_path), write_result)


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    root: str,
    crawl: str | None,
    every: str | None,
) -> None:
    """Run a streaming job on the files in a directory, resuming from its checkpoint."""
    job, options = STREAMS[name], {}
    if _has_parameter(job, "graph"):
        if not crawl:
            raise ValueError(f"{name} needs --crawl")
        options["graph"] = Graph.from_arcs(spark.read.parquet(crawl))
    elif crawl:
        if not _has_parameter(job, "crawl"):
            raise ValueError(f"{name} does not start from a crawl")
        options["crawl"] = spark.read.parquet(crawl)

    read_stream = (
        feed.read_line_stream
        if _has_parameter(job, "lines")
        else feed.read_event_stream
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    job(read_stream(spark, inbox), root, **options).trigger(
        **trigger
    ).start().awaitTermination()


def _has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _get_doc_summary(function: Callable) -> str:
    return (
        inspect.getdoc(function).splitlines()[0].replace(":func:", "").replace("`", "")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wedgework", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, choices: dict | None = None
    ) -> argparse.ArgumentParser:
        epilog = "\n".join(
            f"{key:28} {_get_doc_summary(job)}" for key, job in (choices or {}).items()
        )
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(command),
            description=_get_doc_summary(command),
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="one of those below"
            )
        return subparser

    for name, job in FILE_JOBS.items():
        job_parser = add_command(name, job)
        for path_param in list(inspect.signature(job).parameters)[1:]:
            job_parser.add_argument(path_param)

    query_parser = add_command("query", run_query, QUERIES)
    query_parser.add_argument("data_dir", help="the folder that holds the input tables")
    query_parser.add_argument("output_path", help="a new folder for the result")
    query_parser.add_argument(
        "--keep", metavar="DIR", help="where to keep the query's tables or model"
    )

    stream_parser = add_command("stream", run_stream, STREAMS)
    stream_parser.add_argument("inbox", help="the folder to watch")
    stream_parser.add_argument(
        "root", help="the folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--crawl", metavar="PATH", help="Parquet arcs (src, dst) to start from"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else stop when idle",
    )
    return parser
