"""Command-line interface: ``python -m lendprint <command> --help``.

Each command is a function that takes a SparkSession followed by its options. An option without a default is required.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from lendprint.features.targets import (
    compute_target_labels,
    compute_target_profits,
    get_target_users,
)
from lendprint.layout import NUMERIC_FEATURES
from lendprint.models import underwriting
from lendprint.plans import (
    address_cache,
    feature_run,
    feature_upkeep,
    ingest,
    target_lists,
)
from lendprint.reports.correlations import pairwise_correlations
from lendprint.session import build_session
from lendprint.sources.addresses import read_addresses
from lendprint.sources.csv_tables import read_features, read_targets, write_csv_table
from lendprint.sources.geocoder import CallPolicy, http_geocoder, reverse_geocode
from lendprint.sources.lookup_store import LookupStore
from lendprint.sources.requests import read_requests
from lendprint.streaming import counters, events, revisions
from lendprint.streaming.arrivals import Arrivals

_COMMANDS: list[Callable] = []
# Streaming jobs whose only input is requests: job name -> (table factory, start function).
_STREAMING_JOBS = {
    "day-periods": (counters.day_period_table, counters.count_day_periods),
    "handset-health": (counters.handset_health_table, counters.track_handset_health),
    "page-visits": (counters.page_visit_table, counters.count_page_visits),
    "sessions": (revisions.session_table, revisions.track_sessions),
    "shared-devices": (revisions.device_user_table, revisions.watch_shared_devices),
}


def _command(function: Callable) -> Callable:
    _COMMANDS.append(function)
    return function


@_command
def features(
    spark,
    targets: str,
    telemetry: str,
    addresses: str,
    output: str,
    legacy_zeros: bool = False,
    from_store: bool = False,
):
    """Write the feature CSV of every target from the Parquet archive or, with --from-store, from a store of `index`."""
    run_job = (
        feature_run.run_stored_feature_job
        if from_store
        else feature_run.run_feature_job
    )
    run_job(spark, targets, telemetry, addresses, output, legacy_zeros)


@_command
def features_from_documents(
    spark,
    documents: str,
    targets: str,
    addresses: str,
    output: str,
    quarantine: str,
    legacy_zeros: bool = False,
):
    """Write the feature CSV for all targets from JSON-lines documents."""
    feature_run.run_document_feature_job(
        spark, documents, targets, addresses, output, quarantine, legacy_zeros
    )


@_command
def applicant(
    spark, user_id: int, telemetry: str, addresses: str, from_store: bool = False
):
    """Print one applicant's features as JSON. With --from-store, the telemetry is a store that `index` has written."""
    compute_features = (
        feature_run.stored_applicant_features
        if from_store
        else feature_run.applicant_features
    )
    result = compute_features(spark, user_id, telemetry, addresses)
    print(result.message or json.dumps(result.features.first().asDict(), default=int))


@_command
def index(spark, telemetry: str, store: str):
    """Add archived requests to a lookup store for single-applicant queries, creating the store if needed."""
    LookupStore(spark, store).add(read_requests(spark, telemetry))


@_command
def fetch(
    spark, store: str, targets: str, output: str, skipped: str, own_only: bool = False
):
    """Export the targets' telemetry from a lookup store as Parquet, and the targets without a device as CSV."""
    lookup_store = LookupStore(spark, store)
    users = get_target_users(read_targets(spark, targets))
    index_entries = lookup_store.shelves_of(users)
    (
        lookup_store.fetch_own(users)
        if own_only
        else lookup_store.fetch_shelves(index_entries)
    ).write.parquet(output)
    write_csv_table(
        users.join(index_entries.filter("device IS NOT NULL"), "user_id", "left_anti"),
        skipped,
    )


@_command
def fetch_devices(spark, store: str, devices: str, output: str):
    """Export all events for the devices listed in a text file (one per line) from a lookup store as Parquet."""
    LookupStore(spark, store).fetch_devices(
        spark.read.text(devices).toDF("device")
    ).write.parquet(output)


@_command
def resume(
    spark,
    targets: str,
    telemetry: str,
    addresses: str,
    earlier: str,
    progress: str,
    output: str,
    batches: int = 8,
):
    """Complete an existing feature CSV, checkpointing progress. Rerun to resume after an interruption."""
    feature_upkeep.resume_feature_job(
        spark, targets, telemetry, addresses, earlier, progress, output, batches
    )


@_command
def refresh(
    spark, store: str, targets: str, telemetry: str, addresses: str, since: datetime
):
    """Upsert features for users affected by newly archived requests into the feature store, creating it if needed."""
    inputs = (
        read_targets(spark, targets),
        read_requests(spark, telemetry),
        read_addresses(spark, addresses),
    )
    feature_upkeep.refresh_feature_store(
        feature_upkeep.feature_store(spark, store), *inputs, since
    )


@_command
def conform(spark, earlier: str, output: str):
    """Migrate a feature CSV from an older schema to the current one."""
    feature_upkeep.run_conform_job(spark, earlier, output)


@_command
def diff(spark, old: str, new: str, output: str):
    """Write the users and features that differ between two feature CSVs, which may have different schemas."""
    feature_upkeep.run_diff_job(spark, old, new, output)


@_command
def correlate(spark, feature_csv: str, output: str):
    """Write the pairwise correlations of the numeric features in a feature CSV."""
    write_csv_table(
        pairwise_correlations(read_features(spark, feature_csv), NUMERIC_FEATURES),
        output,
    )


@_command
def narrow_targets(spark, targets: str, earlier: str, output: str):
    """Filter a target CSV to the users present in an existing feature CSV."""
    target_lists.filter_target_list(spark, targets, earlier, output)


@_command
def load_uploads(spark, uploads: str, output: str, quarantine: str):
    """Parse a Parquet table of uploaded CSV lines into typed columns and quarantine invalid lines."""
    target_lists.load_uploads(spark.read.parquet(uploads), output, quarantine)


@_command
def clean(spark, documents: str, output: str, quarantine: str):
    """Convert JSON-lines documents to a Parquet event table."""
    ingest.run_cleaning_job(spark, documents, output, quarantine)


@_command
def merge(spark, store: str, telemetry: str, documents: str, quarantine: str):
    """Upsert JSON-lines documents into the event store, which is initialized from the archive."""
    table = ingest.event_store(spark, store)
    ingest.start_event_store(table, read_requests(spark, telemetry))
    ingest.merge_events(
        table, ingest.events_from_documents(spark, documents, quarantine)
    )


@_command
def timelines(spark, telemetry: str, output: str):
    """Export every user's events in time order."""
    ingest.export_timelines(spark, telemetry, output)


@_command
def upsert_addresses(
    spark,
    targets: str,
    telemetry: str,
    addresses: str,
    gazetteer: str,
    output: str,
    quarantine: str,
):
    """Write a compacted address table covering every target's home, falling back to the nearest gazetteer place."""
    inputs = (
        read_targets(spark, targets),
        read_requests(spark, telemetry),
        read_addresses(spark, addresses),
    )
    address_cache.upsert_address_cache(
        *inputs, spark.read.parquet(gazetteer), output, quarantine
    )


@_command
def geocode(
    spark,
    targets: str,
    telemetry: str,
    addresses: str,
    url_template: str,
    user_agent: str,
    answers: str,
    output: str,
    connections: int = CallPolicy.connections,
    calls_per_second: float = CallPolicy.calls_per_second,
    max_attempts: int = CallPolicy.max_attempts,
):
    """Backfill an address table from a geocoding service whose URL takes {lat} and {lon}. Rerun to resume.

    With --max-attempts 0, each point is retried until the service responds.
    """
    inputs = (
        read_targets(spark, targets),
        read_requests(spark, telemetry),
        read_addresses(spark, addresses),
    )
    policy = CallPolicy(connections, calls_per_second, max_attempts or None)
    geocode_points = partial(
        reverse_geocode, geocoder=http_geocoder(url_template, user_agent), policy=policy
    )
    address_cache.run_backfill_job(*inputs, geocode_points, answers, output)


@_command
def address(
    spark,
    lat: float,
    lon: float,
    addresses: str,
    url_template: str = "",
    user_agent: str = "lendprint",
):
    """Print the address of one coordinate as JSON. On a cache miss, call the geocoding service if a URL is given."""
    geocoder = http_geocoder(url_template, user_agent) if url_template else None
    print(
        json.dumps(
            address_cache.find_address(
                read_addresses(spark, addresses), lat, lon, geocoder
            )
        )
    )


@_command
def train(spark, feature_csv: str, targets: str, classifier: str, regression: str):
    """Fit and save the profitability classifier and the profit regression."""
    features_df = read_features(spark, feature_csv)
    targets_df = read_targets(spark, targets)
    underwriting.train_profitability_classifier(
        features_df, compute_target_labels(targets_df), classifier
    )
    underwriting.train_profit_regression(
        features_df, compute_target_profits(targets_df), regression
    )


@_command
def score(spark, feature_csv: str, model: str, output: str):
    """Write a saved model's prediction for every user in a feature CSV."""
    predictions = underwriting.predict(read_features(spark, feature_csv), model)
    write_csv_table(predictions.select("user_id", "prediction"), output)


@_command
def stream(spark, job: str, arrivals: str, table: str, interval: str = ""):
    """Update a table from the request stream: day-periods, handset-health, page-visits, sessions, shared-devices."""
    if job not in _STREAMING_JOBS:
        raise SystemExit(f"--job must be one of: {', '.join(_STREAMING_JOBS)}")
    open_table, start_query = _STREAMING_JOBS[job]
    start_query(
        open_table(spark, table), Arrivals(arrivals, interval=interval)
    ).awaitTermination()


@_command
def stream_documents(
    spark, arrivals: str, table: str, quarantine: str, interval: str = ""
):
    """Stream incoming files of numbered document lines into the event table."""
    tables = events.cleaned_event_table(spark, table), events.rejected_line_table(
        spark, quarantine
    )
    events.clean_documents(
        *tables, Arrivals(arrivals, interval=interval)
    ).awaitTermination()


@_command
def stream_addresses(
    spark, arrivals: str, addresses: str, table: str, interval: str = ""
):
    """Enrich incoming requests with the flags of their cached address."""
    tagged_table = events.tagged_event_table(spark, table)
    source = Arrivals(arrivals, interval=interval)
    events.tag_addresses(
        tagged_table, read_addresses(spark, addresses), source
    ).awaitTermination()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendprint").setLevel(logging.INFO)
    options.pop("command")(spark or build_session(), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendprint", description="Underwriting features from mobile-app telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(function.__name__),
            help=function.__doc__,
            description=function.__doc__,
        )
        subparser.set_defaults(command=function)
        for param in list(inspect.signature(function).parameters.values())[1:]:
            flag = f"--{_to_kebab_case(param.name)}"
            if param.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                arg_type = (
                    datetime.fromisoformat
                    if param.annotation is datetime
                    else param.annotation
                )
                required = param.default is param.empty
                subparser.add_argument(
                    flag, type=arg_type, default=param.default, required=required
                )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
