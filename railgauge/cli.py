"""Run one job from the command line, for example from a scheduler."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from railgauge.functions.dates import NETWORK_TIME_ZONE, TIME_SLOTS
from railgauge.models.store import ModelStore
from railgauge.models.tuning import CANDIDATES, NUM_FOLDS, Candidate
from railgauge.operators.retries import MAX_ATTEMPTS
from railgauge.plans import (
    capture,
    catalog,
    ingest,
    merges,
    publish,
    refresh,
    setup,
    star,
    study,
    travel_model,
)
from railgauge.plans.history import load_history
from railgauge.plans.model_upkeep import refresh_travel_model
from railgauge.plans.retries import quarantine_responses, write_retry_requests
from railgauge.runtime import build_session
from railgauge.sources.inputs import InputFolder
from railgauge.sources.report_files import read_report_files
from railgauge.sources.warehouse import RAW_TABLES, Warehouse
from railgauge.streaming import pages, travel, trips

_PREVIEW_ROWS = 40
_TEST_PERIOD = timedelta(days=180)


@dataclass(frozen=True)
class Jobs:
    """CLI commands. Each public method is a command, and its one-line docstring is the help text."""

    inputs: InputFolder
    warehouse: Warehouse
    model: ModelStore
    options: argparse.Namespace

    def setup(self):
        """Create the warehouse and load its seed data."""
        return setup.set_up_warehouse(self.inputs, self.warehouse)

    def monthly_refresh(self):
        """Ingest pages and reports, rebuild all models and test them."""
        return refresh.monthly_refresh(
            self.inputs, self.warehouse, self.options.load_time
        ).quality

    def travel_refresh(self):
        """Plan requests, load landed responses and rebuild the peak analysis."""
        return refresh.travel_refresh(
            self.inputs, self.warehouse, self.options.load_time.date()
        )

    def ingest_pages(self):
        """Load monthly ridership from stored web pages."""
        return ingest.ingest_pages(self.inputs, self.warehouse, self.options.load_time)

    def ingest_reports(self):
        """Load yearly ridership from decoded report pages, or from the files in --reports."""
        report_pages = (
            self._decode_reports()
            if self.options.reports
            else self.inputs.read("report_pages")
        )
        return ingest.ingest_reports(
            report_pages, self.warehouse, self.options.load_time
        )

    def _decode_reports(self) -> DataFrame:
        files_df = read_report_files(self.warehouse.spark, self.options.reports)
        ingest.store_report_pages(
            files_df, pkgutil.resolve_name(self.options.decoder), self.warehouse
        )
        return self.warehouse.mart("report_pages").read()

    def load_backfill(self):
        """Load all valid manually entered ridership."""
        return ingest.load_backfill(self.inputs, self.warehouse, self.options.load_time)

    def merge_backfill(self):
        """Load manually entered ridership for new months and lines only."""
        return ingest.merge_new_ridership(
            self.inputs, self.warehouse, self.options.load_time
        )

    def apply_corrections(self):
        """Upsert manual corrections into the current figures."""
        return merges.upsert_ridership_corrections(
            self.inputs, self.warehouse, self.warehouse, self.options.load_time
        )

    def merge_holidays(self):
        """Merge the holiday list into the calendar."""
        return merges.merge_calendar_holidays(self.inputs, self.warehouse)

    def plan_requests(self):
        """Write the routing requests for one --slot or all slots."""
        load_date = self.options.load_time.date()
        return capture.write_route_requests(
            self.warehouse, self.warehouse, load_date, self.options.slot
        )

    def capture(self):
        """Load the routing responses for one --slot or all slots."""
        return capture.capture_travel_times(
            self.inputs.read("route_responses"), self.warehouse, self.options.slot
        )

    def keep_failures(self):
        """Quarantine the routing responses that contain no measurement."""
        return quarantine_responses(self.inputs.read("route_responses"), self.warehouse)

    def plan_retries(self):
        """Write the retryable failed requests for one --slot or all slots."""
        load_date = self.options.load_time.date()
        return write_retry_requests(
            self.warehouse, load_date, self.options.slot, self.options.attempts
        )

    def history(self):
        """List and audit the loads of a raw --table, newest first."""
        return load_history(self.warehouse, self.options.table).orderBy(
            "load_number", ascending=False
        )

    def publish(self):
        """Rebuild the models in one --layer or all layers."""
        return publish.publish_layers(
            self.warehouse, self.warehouse, self.options.layer
        )

    def open(self):
        """Run an --sql query on the warehouse, or list its relations."""
        spark = self.warehouse.spark
        relations = catalog.open_warehouse(spark, self.warehouse.root.path)
        return (
            spark.sql(self.options.sql)
            if self.options.sql
            else catalog.describe_relations(spark, relations)
        )

    def update_comparison(self):
        """Merge new and late-arriving raw rows into the line comparison."""
        return (
            merges.update_line_comparison(self.warehouse, self.warehouse)
            .groupBy("change_type")
            .count()
        )

    def test(self):
        """Run the data assertions."""
        return publish.run_assertions(self.warehouse, self.warehouse)

    def load_star(self):
        """Load the star schema's dimensions and both fact tables."""
        return star.load_star_schema(
            self.inputs, self.warehouse, self.warehouse, self.options.load_time.date()
        )

    def update_stations(self):
        """Apply the station changes to the station dimension."""
        return star.apply_station_changes(
            self.inputs, self.warehouse, self.options.load_time.date()
        )

    def study(self):
        """Run the full ridership analysis and save the results."""
        return study.run_ridership_study(self.inputs, self.warehouse, self.warehouse)

    def train(self):
        """Fit the travel-time regressors and save the best."""
        return travel_model.train_travel_model(self.inputs, self.model)

    def tune(self):
        """Cross-validate boosted --candidates and save the best."""
        return travel_model.tune_travel_model(
            self.inputs, self.model, self.options.candidates, self.options.folds
        )

    def refresh_model(self):
        """Retrain on the captured measurements and replace the saved model if the new one performs better."""
        first_test_date = (
            self.options.first_test_date or self.options.load_time.date() - _TEST_PERIOD
        )
        return refresh_travel_model(
            self.inputs, self.model, first_test_date, self.warehouse
        )

    def score(self):
        """Score the --journeys with the saved model."""
        journeys_df = self.inputs.spark.read.parquet(
            self.options.journeys or self.inputs.path("journeys")
        )
        return travel_model.score_journeys(
            journeys_df, self.inputs, self.model, self.warehouse
        )

    def predict(self):
        """Predict travel times for pending trips with the saved model."""
        return travel_model.predict_travel_times(
            self.inputs, self.model, self.warehouse
        )

    def stream_capture(self):
        """Load newly landed routing responses."""
        return travel.stream_travel_capture(
            self.inputs, self.warehouse, self.options.files_per_batch
        )

    def stream_peak(self):
        """Load newly landed routing responses and update the peak analysis after each batch."""
        return travel.stream_peak_analysis(
            self.inputs, self.warehouse, self.options.files_per_batch
        )

    def stream_failures(self):
        """Load newly landed routing responses, quarantine the unusable ones and list the failed requests."""
        return travel.stream_failed_requests(
            self.inputs, self.warehouse, self.options.files_per_batch
        )

    def stream_health(self):
        """Update the share of unusable responses in each poll."""
        return travel.stream_capture_health(
            self.inputs, self.warehouse, self.options.files_per_batch
        )

    def stream_route_stats(self):
        """Update route statistics from newly landed measurements."""
        return travel.stream_route_stats(
            self.inputs, self.warehouse, self.options.files_per_batch
        )

    def stream_latest(self):
        """Update each route's most recent travel time."""
        return travel.stream_latest_travel_time(
            self.inputs, self.warehouse, self.options.files_per_batch
        )

    def stream_pages(self):
        """Update the latest published figures from newly fetched pages."""
        return pages.stream_page_figures(
            self.inputs, self.warehouse, self.options.files_per_batch
        )

    def stream_trips(self):
        """Score newly landed trips with the saved model."""
        return trips.stream_score_trips(
            self.inputs, self.model, self.warehouse, self.options.files_per_batch
        )


COMMANDS: dict[str, Callable[[Jobs], object]] = {
    name.replace("_", "-"): method
    for name, method in vars(Jobs).items()
    if inspect.isfunction(method) and not name.startswith("_")
}


def _parse_candidate(text: str) -> Candidate:
    return Candidate(*map(int, text.split("x")))


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:20}{method.__doc__}" for name, method in COMMANDS.items()
    )
    parser = argparse.ArgumentParser(
        prog="railgauge",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=COMMANDS, metavar="JOB")
    add(
        "--inputs",
        default=".",
        help="folder with one <table>.parquet per input table (default: this one)",
    )
    add("--warehouse", required=True, help="root folder of the warehouse")
    add(
        "--model",
        help="folder of the travel-time model (default: travel_model in the warehouse)",
    )
    add(
        "--load-time",
        type=datetime.fromisoformat,
        default=datetime.now(NETWORK_TIME_ZONE).replace(tzinfo=None, microsecond=0),
        help="local time that identifies the run; repeat it to resume a stopped load (default: now)",
    )
    add("--slot", choices=TIME_SLOTS)
    add(
        "--attempts",
        type=int,
        default=MAX_ATTEMPTS,
        help="failures after which a request is not sent again",
    )
    add("--table", choices=RAW_TABLES, default="travel_times")
    add("--layer", choices=publish.LAYERS)
    add("--sql", help="query on the warehouse's tables and views")
    add(
        "--journeys",
        help="Parquet table of journeys to estimate (default: journeys.parquet in the inputs)",
    )
    add(
        "--candidates",
        type=_parse_candidate,
        nargs="+",
        default=CANDIDATES,
        metavar="TREESxDEPTH",
        help="such as 200x7",
    )
    add("--folds", type=int, default=NUM_FOLDS)
    add(
        "--first-test-date",
        type=date.fromisoformat,
        help="default: 180 days before the load time",
    )
    add("--reports", help="folder of annual report files")
    add(
        "--decoder",
        default="railgauge.sources.report_files:decode_pdf",
        help="module:function that reads a report",
    )
    add(
        "--files-per-batch",
        type=int,
        help="largest number of landed files in one batch of a stream",
    )
    add("--master", help="Spark master, if the launcher does not set one")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and print its result. Return exit code 1 if the job ran assertions and any failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("railgauge").setLevel(logging.INFO)
    spark = build_session(options.master)
    model_store = ModelStore(
        spark, options.model or f"{options.warehouse}/travel_model"
    )
    jobs = Jobs(
        InputFolder(spark, options.inputs),
        Warehouse(spark, options.warehouse),
        model_store,
        options,
    )

    result = COMMANDS[options.job](jobs)
    if isinstance(result, publish.QualityResult):
        result.report.orderBy("passed", "relation", "column_name").show(
            _PREVIEW_ROWS, truncate=False
        )
        return 0 if result.passed else 1
    if isinstance(result, DataFrame):
        result.show(_PREVIEW_ROWS, truncate=False)
    else:
        print(result)
    return 0
