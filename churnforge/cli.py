"""Command-line interface: `python -m churnforge <job> --input ... --output ...`.

Each command is a function. Its parameters after the session become CLI options, and its docstring is the help text.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.jobs import (
    catalogue,
    cleaning,
    dashboard,
    features,
    ingestion,
    modelling,
    reporting,
)
from churnforge.jobs.custom import run_reports
from churnforge.jobs.model_audit import audit_model_run
from churnforge.jobs.workflow import run_workflow
from churnforge.ml.evaluation import RECALL_GOAL
from churnforge.ml.experiment import Experiment
from churnforge.ml.models import FOREST, MODEL_NAMES
from churnforge.ml.split import SEED
from churnforge.operators.checks import ChecksFailed
from churnforge.plans.index import QUERIES, describe_queries
from churnforge.reports.assistant import INTENT_CONFIGS
from churnforge.reports.custom import parse_definitions
from churnforge.reports.topics import CROSS_DIMENSIONS, TOPICS, Topic
from churnforge.runtime import files
from churnforge.runtime.session import build_session
from churnforge.schema import (
    CUSTOMERS,
    LAYOUTS,
    PRODUCTS,
    TABLE_SCHEMAS,
    UPLOADS_SCHEMA,
)
from churnforge.sources import inputs, runs, uploads
from churnforge.streaming import customers, intake, questions
from churnforge.streaming.runner import Streams, read_feed

_OPTIONS = {
    "query_name": (
        "--name",
        {"required": True, "choices": QUERIES, "metavar": "QUERY", "help": "see below"},
    ),
    "source": (
        "--input",
        {
            "required": True,
            "help": "the input; <output>/@current names a job's current run",
        },
    ),
    "output": (
        "--output",
        {"required": True, "help": "the location at which the job publishes"},
    ),
    "file_format": (
        "--format",
        {"choices": inputs.SHEET_FORMATS, "default": "parquet", "help": "of the input"},
    ),
    "snapshot": (
        "--snapshot",
        {"required": True, "help": "the accepted customer table, as Parquet"},
    ),
    "model": (
        "--model",
        {"required": True, "help": "the output location of the job that saved it"},
    ),
    "preprocessing": (
        "--preprocessing",
        {"required": True, "help": "the output location of the job that saved it"},
    ),
    "kind": (
        "--kind",
        {"required": True, "choices": LAYOUTS, "help": "what the files hold"},
    ),
    "as_table": (
        "--uploads-table",
        {"action": "store_true", "help": "the input is a table of files, not a folder"},
    ),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "stop on failed checks, naming each"},
    ),
    "topic": (
        "--topic",
        {
            "default": "A",
            "help": "; ".join(f"{key}: {', '.join(TOPICS[key])}" for key in TOPICS),
        },
    ),
    "dimension": (
        "--dimension",
        {"help": "one of the topic's dimensions; the first by default"},
    ),
    "cross": (
        "--cross",
        {
            "nargs": 2,
            "default": CROSS_DIMENSIONS[:2],
            "help": "the cross report's dimensions",
        },
    ),
    "wording": (
        "--wording",
        {
            "choices": INTENT_CONFIGS,
            "default": "current",
            "help": "keywords and answers",
        },
    ),
    "chosen": (
        "--choose",
        {"choices": MODEL_NAMES, "default": FOREST, "help": "the model to deliver"},
    ),
    "seed": (
        "--seed",
        {"type": int, "default": SEED, "help": "of the split and the trees"},
    ),
    "definitions": (
        "--definitions",
        {"required": True, "help": "a JSON file that defines the reports"},
    ),
    "recall": (
        "--recall",
        {
            "type": float,
            "default": RECALL_GOAL,
            "help": "the share of churners to exceed",
        },
    ),
    "trained": (
        "--trained",
        {
            "action": "store_true",
            "help": "the input is the output location of a training job",
        },
    ),
    "interval": (
        "--follow",
        {"help": "keep running, at an interval such as '1 minute'"},
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "the most input files in one batch"},
    ),
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(job: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


def _customers(
    spark: SparkSession, source: str, file_format: str = "parquet"
) -> DataFrame:
    return inputs.read_sheet(spark, source, CUSTOMERS, file_format)


def _read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return inputs.read_table(spark, source, TABLE_SCHEMAS[table])


def _read_uploads(
    spark: SparkSession, source: str, as_table: bool, kind: str, extension: str
) -> DataFrame:
    if as_table:
        return inputs.read_table(spark, source, UPLOADS_SCHEMA).filter(
            F.col("kind") == kind
        )
    return uploads.read_folder(
        spark, inputs.resolve_input_path(spark, source), kind, extension
    )


def _load_run(spark: SparkSession, location: str) -> runs.Run:
    return runs.require_current_run(spark, inputs.resolve_input_path(spark, location))


@command
def ingest_workbooks(
    spark: SparkSession, source: str, output: str, kind: str, as_table: bool
) -> None:
    """Ingest xlsx workbooks into one typed table, and list the rejected files."""
    ingestion.ingest_workbooks(
        _read_uploads(spark, source, as_table, kind, "xlsx"), LAYOUTS[kind], output
    )


@command
def ingest_csv(
    spark: SparkSession, source: str, output: str, kind: str, as_table: bool
) -> None:
    """Ingest CSV files into one typed table, and quarantine malformed files and records."""
    ingestion.ingest_csv(
        _read_uploads(spark, source, as_table, kind, "csv"), LAYOUTS[kind], output
    )


@command
def csv_schemas(
    spark: SparkSession, source: str, output: str, kind: str, as_table: bool
) -> None:
    """Infer the schema of each CSV file, and report drift from the declared schema."""
    ingestion.report_csv_schemas(
        _read_uploads(spark, source, as_table, kind, "csv"), output
    )


@command
def workbook_lifecycle(
    spark: SparkSession, source: str, output: str, as_table: bool
) -> None:
    """Report churn by lifecycle stage directly from customer workbooks."""
    ingestion.report_workbook_lifecycle(
        _read_uploads(spark, source, as_table, CUSTOMERS.kind, "xlsx"), output
    )


@command
def explore_catalogue(
    spark: SparkSession, source: str, output: str, file_format: str
) -> None:
    """Profile the product sheet, filter it, and compare prices by category and province."""
    catalogue.explore_catalogue(
        inputs.read_sheet(spark, source, PRODUCTS, file_format), output
    )


@command
def export_catalogue(
    spark: SparkSession, source: str, output: str, file_format: str
) -> None:
    """Export the product sheet as spreadsheet-friendly CSV, and verify it by reading it back."""
    catalogue.export_catalogue(
        inputs.read_sheet(spark, source, PRODUCTS, file_format), output
    )


@command
def quick_clean(
    spark: SparkSession, source: str, output: str, file_format: str
) -> None:
    """Impute nulls and standardize categories in the customer sheet, and count remaining data quality issues."""
    cleaning.quick_clean(_customers(spark, source, file_format), output)


@command
def audited_clean(
    spark: SparkSession, source: str, output: str, file_format: str, strict: bool
) -> None:
    """Clean the customer sheet, with a log of every step and before-and-after audit reports."""
    cleaning.audited_clean(_customers(spark, source, file_format), output, strict)


@command
def accept(spark: SparkSession, source: str, output: str, file_format: str) -> None:
    """Split a cleaned sheet into accepted customers and quarantined rows with invalid IDs or labels."""
    cleaning.accept_customers(_customers(spark, source, file_format), output)


@command
def merge_updates(spark: SparkSession, source: str, snapshot: str, output: str) -> None:
    """Upsert each customer's latest valid update into the snapshot, or into the result of an earlier merge."""
    snapshot_df = inputs.read_table(
        spark, snapshot, CUSTOMERS.schema, keep_other_columns=True
    )
    cleaning.merge_snapshot(
        snapshot_df, _read_table(spark, source, "customer_updates"), output
    )


@command
def customer_history(
    spark: SparkSession, source: str, snapshot: str, output: str
) -> None:
    """Build each customer's history of stage, complaint and churn status from the snapshot and its updates."""
    cleaning.build_customer_history(
        _customers(spark, snapshot),
        _read_table(spark, source, "customer_updates"),
        output,
    )


@command
def custom_reports(
    spark: SparkSession, source: str, definitions: str, output: str
) -> None:
    """Run custom reports, each with its table, filter, dimensions and measures, on a folder of <table>.parquet."""
    report_defs = parse_definitions(
        json.loads(
            files.read_text(spark, inputs.resolve_input_path(spark, definitions))
        )
    )
    run_reports(spark, inputs.resolve_input_path(spark, source), report_defs, output)


@command
def segment_reports(
    spark: SparkSession, source: str, output: str, file_format: str, strict: bool
) -> None:
    """Validate the snapshot and publish the eight churn reports."""
    reporting.report_segments(_customers(spark, source, file_format), output, strict)


@command
def topic_report(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str,
    topic: str,
    dimension: str | None,
    cross: Sequence[str],
    strict: bool,
) -> None:
    """Publish the overall metrics with one topic's segment report and a cross-segment report."""
    selected_topic = Topic.choose(topic, dimension, cross)
    reporting.report_topic(
        _customers(spark, source, file_format), output, selected_topic, strict
    )


@command
def chart_datasets(
    spark: SparkSession, source: str, output: str, file_format: str
) -> None:
    """Compute the datasets for the four churn charts."""
    reporting.report_charts(_customers(spark, source, file_format), output)


@command
def build_dashboard(
    spark: SparkSession, source: str, output: str, file_format: str
) -> None:
    """Publish the dashboard's reports, cards, filter options and risk summary."""
    dashboard.build_dashboard(_customers(spark, source, file_format), output)


@command
def export_category_slices(
    spark: SparkSession, source: str, output: str, file_format: str
) -> None:
    """Export the dashboard's category table once per filter option."""
    dashboard.export_category_slices(_customers(spark, source, file_format), output)


@command
def respond_to_requests(
    spark: SparkSession, source: str, snapshot: str, output: str
) -> None:
    """Build a JSON response for each category table request."""
    dashboard.respond_to_requests(
        _read_table(spark, source, "dashboard_requests"),
        _customers(spark, snapshot),
        output,
    )


@command
def answer_questions(
    spark: SparkSession, source: str, snapshot: str, output: str, wording: str
) -> None:
    """Answer each assistant question with metrics from the snapshot's reports."""
    questions_df = _read_table(spark, source, "assistant_questions")
    dashboard.answer_questions(
        questions_df, _customers(spark, snapshot), output, INTENT_CONFIGS[wording]
    )


@command
def prepare_features(
    spark: SparkSession, source: str, output: str, file_format: str, seed: int
) -> None:
    """Create the train/test split, build the feature matrix and evaluate the majority-class baseline."""
    features.prepare_features(_customers(spark, source, file_format), output, seed)


@command
def learn_preprocessing(
    spark: SparkSession, source: str, output: str, file_format: str
) -> None:
    """Fit imputation, scaling and categorical encoding on a full table, and save the parameters."""
    features.learn_preprocessing(_customers(spark, source, file_format), output)


@command
def encode_updates(
    spark: SparkSession, source: str, preprocessing: str, output: str
) -> None:
    """Build the feature matrix for customer updates with saved preprocessing, without refitting."""
    features.encode_updates(
        _read_table(spark, source, "customer_updates"),
        _load_run(spark, preprocessing),
        output,
    )


@command
def compare_models(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str,
    chosen: str,
    seed: int,
) -> None:
    """Compare a baseline and three classifiers; then score, explain and save the selected model."""
    modelling.compare_models(
        _customers(spark, source, file_format), output, chosen, seed
    )


@command
def train(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str,
    chosen: str,
    seed: int,
) -> None:
    """Train and save one classifier, with its test predictions, risk list and feature importances."""
    modelling.train_model(_customers(spark, source, file_format), output, chosen, seed)


@command
def score(
    spark: SparkSession, source: str, model: str, output: str, file_format: str
) -> None:
    """Score a customer sheet with a saved model, without training."""
    modelling.score_customers(
        _customers(spark, source, file_format), _load_run(spark, model), output
    )


@command
def audit_model(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    file_format: str,
    seed: int,
    strict: bool,
) -> None:
    """Audit the artifacts of a model comparison run on this input, without training."""
    model_run = runs.Run(spark, inputs.resolve_input_path(spark, model))
    customer_count = _customers(spark, source, file_format).count()
    audit_model_run(
        runs.get_current_run(spark, model_run.folder) or model_run,
        customer_count,
        output,
        strict,
        seed,
    )


@command
def retention_cutoff(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str,
    recall: float,
    trained: bool,
) -> None:
    """Find the shortest contact list that meets a recall target, using a new random forest or saved predictions."""
    if trained:
        predictions = _load_run(spark, source).read_csv("predictions")
    else:
        predictions = Experiment.train(
            _customers(spark, source, file_format), [FOREST]
        ).held_out_predictions(FOREST)
    modelling.select_threshold(predictions, output, recall)


@command
def workflow(spark: SparkSession, source: str, output: str, file_format: str) -> None:
    """Run the full pipeline from raw sheet to risk list; an interrupted run resumes at the unfinished phase."""
    run_workflow(spark, source, output, file_format)


@command
def stream_workbooks(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None,
    files_per_batch: int | None,
) -> None:
    """Ingest workbooks from an uploads table as they arrive, and maintain an ingestion log."""
    with Streams(spark, output, interval) as streams:
        intake.land_workbooks(
            read_feed(spark, source, "workbook_files", files_per_batch), streams
        )


@command
def stream_clean(
    spark: SparkSession,
    source: str,
    snapshot: str,
    output: str,
    interval: str | None,
    files_per_batch: int | None,
) -> None:
    """Clean and deduplicate customer updates as they arrive."""
    updates = read_feed(spark, source, "customer_updates", files_per_batch)
    with Streams(spark, output, interval) as streams:
        customers.clean_updates(updates, _customers(spark, snapshot), streams)


@command
def stream_quality(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None,
    files_per_batch: int | None,
) -> None:
    """Maintain daily counts of data quality issues in the customer update stream."""
    with Streams(spark, output, interval) as streams:
        customers.monitor_quality(
            read_feed(spark, source, "customer_updates", files_per_batch), streams
        )


@command
def stream_lifecycle(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None,
    files_per_batch: int | None,
) -> None:
    """Update churn by lifecycle stage as customers' stages and labels change."""
    with Streams(spark, output, interval) as streams:
        customers.track_lifecycle(
            read_feed(spark, source, "customer_updates", files_per_batch), streams
        )


@command
def stream_risk(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    interval: str | None,
    files_per_batch: int | None,
) -> None:
    """Keep each customer's churn risk score up to date with a saved model."""
    updates = read_feed(spark, source, "customer_updates", files_per_batch)
    with Streams(spark, output, interval) as streams:
        customers.track_risk(updates, _load_run(spark, model), streams)


@command
def stream_intents(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None,
    files_per_batch: int | None,
) -> None:
    """Maintain hourly counts of assistant questions by intent."""
    with Streams(spark, output, interval) as streams:
        questions.count_intents(
            read_feed(spark, source, "assistant_questions", files_per_batch), streams
        )


@command
def query(
    spark: SparkSession, query_name: str, source: str, output: str, strict: bool
) -> None:
    """Run a predefined query on a folder of <table>.parquet, and write its result as CSV."""
    query_fn = QUERIES[query_name]
    if strict:
        if "strict" not in inspect.signature(query_fn).parameters:
            raise ValueError(f"the query {query_name} has no strict mode")
        query_fn = partial(query_fn, strict=True)
    with runs.publish(spark, output) as run:
        run.write_csv(
            query_name, query_fn(spark, inputs.resolve_input_path(spark, source))
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="churnforge", description="Customer churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="<job>")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            epilog=f"queries:\n{describe_queries()}" if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            option, settings = _OPTIONS[parameter]
            subparser.add_argument(option, dest=parameter, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its output directory. Return exit code 1 on invalid input or failed checks."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("churnforge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"churnforge {name}")
    try:
        COMMANDS[name](spark, **options)
    except (ChecksFailed, FileNotFoundError, ValueError) as error:
        print(f"churnforge {name}: {error}", file=sys.stderr)
        return 1
    run = runs.get_current_run(spark, options["output"])
    print(run.folder if run else options["output"])
    return 0
