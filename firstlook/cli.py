"""Command-line interface: ``python -m firstlook JOB SOURCE OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firstlook.operators.emails import DEFAULT_QUERIES
from firstlook.plans import ingest
from firstlook.plans.delivery_check import check_delivery_drift
from firstlook.plans.document_analysis import analyse_documents
from firstlook.plans.email_analysis import analyse_emails
from firstlook.plans.health_screen import detect_dropouts, screen_health
from firstlook.plans.image_analysis import analyse_images, audit_labels
from firstlook.plans.learned_preparation import fit_preparation, prepare_delivery
from firstlook.plans.query_log import analyse_query_log
from firstlook.plans.search_index import build_index, search_index
from firstlook.plans.table_analysis import analyse_table
from firstlook.plans.table_preparation import prepare_table
from firstlook.plans.vibration_analysis import analyse_vibration
from firstlook.session import build_session
from firstlook.sources.files import stream_files
from firstlook.sources.tables import (
    LISTING_SCHEMA,
    RASTERS_SCHEMA,
    SAMPLES_SCHEMA,
    stream_parquet,
)
from firstlook.streaming import emails, images, vibration

# Maps each stream kind to its (reader, job) pair.
STREAMS = {
    "recording-features": (
        partial(stream_files, glob="*.mat"),
        vibration.track_recording_features,
    ),
    "signal-seconds": (
        partial(stream_parquet, schema=SAMPLES_SCHEMA),
        vibration.track_signal_seconds,
    ),
    "image-intake": (
        partial(stream_parquet, schema=LISTING_SCHEMA),
        images.track_intake,
    ),
    "image-quality": (
        partial(stream_parquet, schema=RASTERS_SCHEMA),
        images.route_by_quality,
    ),
    "email-terms": (emails.stream_emails, emails.track_term_totals),
}


def run_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    kind: str,
    interval: str | None = None,
    words: Sequence[str] | None = None,
) -> None:
    """Keep a result table current as files arrive in a folder."""
    reader, job = STREAMS[kind]
    table_path = f"{output_dir}/{kind.replace('-', '_')}"
    if reader is emails.stream_emails:
        reader = partial(
            reader, words=words or emails.read_tracked_vocabulary(spark, table_path)
        )
    job(reader(spark, source), table_path, interval).awaitTermination()


def _parse_column_types(text: str) -> dict[str, str]:
    return dict(entry.rsplit(":", 1) for entry in text.split(","))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's options map to its ``job``'s keyword args."""
    parser = argparse.ArgumentParser(
        prog="firstlook", description="Exploratory analyses on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job, keyed: bool = False) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="input file or folder")
        subparser.add_argument("output_dir", help="folder that receives the results")
        if keyed:
            subparser.add_argument(
                "--key", help="unique column that gives the row order"
            )
        return subparser

    table_jobs = {
        "table": analyse_table,
        "prepare": prepare_table,
        "learn": fit_preparation,
    }
    for name, job in table_jobs.items():
        add_command(name, job, keyed=True).add_argument(
            "--measures", nargs="+", help="numeric features; detected if left out"
        )
    add_command("apply", prepare_delivery).add_argument(
        "--learned-dir", required=True, help="output folder of the learn job"
    )
    subparser = add_command("check-delivery", check_delivery_drift)
    subparser.add_argument(
        "--base", required=True, help="table that the files are compared with"
    )
    subparser.add_argument(
        "--key", default="row_id", help="column of the base that the files lack"
    )
    subparser.add_argument(
        "--measures", nargs="+", help="numeric features; detected if left out"
    )
    add_command("vibration", analyse_vibration)
    add_command("health", screen_health)
    add_command("dropouts", detect_dropouts)
    add_command("images", analyse_images)
    add_command("audit-labels", audit_labels)
    subparser = add_command("documents", analyse_documents)
    subparser.add_argument(
        "--labels", required=True, help="table with doc_id and the label"
    )
    subparser.add_argument(
        "--searches", required=True, help="table with item_id and text"
    )
    subparser.add_argument("--label", default="toxic", help="column with 1 or 0")
    subparser = add_command("query-log", analyse_query_log)
    subparser.add_argument(
        "--log", required=True, help="table with a row for every search"
    )
    subparser.add_argument(
        "--text", default="text", help="column of the log with the search text"
    )
    subparser.add_argument(
        "-k", type=int, default=5, help="documents to list for each text"
    )
    subparser.add_argument(
        "--min-score", type=float, help="also list all pairs that reach this"
    )
    subparser = add_command("index", build_index)
    subparser.add_argument(
        "--key", default="doc_id", help="unique column that names a document"
    )
    subparser.add_argument(
        "--text", default="text", help="column with the document's text"
    )
    subparser = add_command("search", search_index)
    subparser.add_argument(
        "--index-dir", required=True, help="output folder of the index job"
    )
    subparser.add_argument(
        "--key", default="query_id", help="unique column that names a search"
    )
    subparser.add_argument(
        "--text", default="query_text", help="column with the search text"
    )
    subparser.add_argument(
        "-k", type=int, default=5, help="documents to list for each text"
    )
    subparser = add_command("emails", analyse_emails, keyed=True)
    subparser.add_argument(
        "--name", default="email_no", help="column that names an email"
    )
    subparser.add_argument(
        "--label", default="prediction", help="column with 1 for spam, 0 for ham"
    )
    subparser.add_argument(
        "--searches", nargs="+", default=DEFAULT_QUERIES, help="texts to find"
    )
    add_command("ingest-csv", ingest.ingest_csv).add_argument(
        "--types",
        type=_parse_column_types,
        required=True,
        help="such as place:string,people:double",
    )
    add_command("ingest-any-csv", ingest.ingest_any_csv)
    add_command("list-files", ingest.write_listing).add_argument(
        "--glob", default="*", help="pattern of the wanted names, such as '*.csv'"
    )
    add_command("ingest-recordings", ingest.ingest_recordings)
    add_command("ingest-images", ingest.ingest_images)
    subparser = add_command("follow", run_stream)
    subparser.add_argument(
        "--kind", choices=STREAMS, required=True, help="the table to keep"
    )
    subparser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    subparser.add_argument(
        "--words", nargs="+", help="word columns, at the start of email-terms"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    result = options.pop("job")(spark, **options)
    if isinstance(result, DataFrame):
        result.show()
