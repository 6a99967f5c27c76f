"""The command line: `python -m pulsegrid COMMAND`, or `spark-submit` with `__main__.py`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.families import MODEL_FAMILIES, PARAM_GRID_COLUMNS
from pulsegrid.operators.metrics import class_frequencies
from pulsegrid.plans import (
    application,
    archive,
    deliveries,
    evaluation,
    fitting,
    live,
    saved_models,
    search_log,
    tuning,
)
from pulsegrid.session import session_builder
from pulsegrid.shape import HEARTBEAT, SignalShape
from pulsegrid.sources.arrivals import LOW_LATENCY, Arrivals
from pulsegrid.sources.feeds import (
    DEFAULT_HOST,
    DEFAULT_PORT,
    folder_feed,
    read_socket_feed,
    text_feed,
)
from pulsegrid.sources.storage import new_scratch_path
from pulsegrid.sources.tables import SCHEMAS
from pulsegrid.streaming.runner import LIVE, Pace
from pulsegrid.training.comparison import print_settings, usual_searches
from pulsegrid.training.settings import DEFAULT_SETTINGS, TrainingSettings

Command = Callable[[SparkSession, argparse.Namespace], None]

_QUERY_MODULES = (
    deliveries,
    archive,
    fitting,
    tuning,
    search_log,
    evaluation,
    saved_models,
    live,
)
# The `TrainingSettings` that are options, and what each means.
_SETTINGS_HELP = {
    "test_share": "share of the beats on which the tuned models are compared",
    "train_ratio": "share of the other beats that hold-out tuning fits to",
    "n_folds": "folds of a cross-validation",
    "hidden_units": "size of the network's hidden layer",
    "seed": "seed of the splits and of the network's starting weights",
}
_REPORT_COLUMNS = (
    *(
        "family",
        "method",
        "accuracy",
        "f1",
        *PARAM_GRID_COLUMNS,
        "classes",
        "confusion",
    ),
    *("elapsed_s", "run_total_s", "family_winner", "champion"),
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the session that the deployment provides."""
    options = _build_parser().parse_args(arguments)
    options.command(session_builder().getOrCreate(), options)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made queries of `pulsegrid.plans`, by the name of their function."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the new files of a CSV folder into a validated table of beats."""
    beats = application.ingest(
        spark, options.csv_folder, options.output, _shape_from_options(options)
    )
    class_frequencies(beats, []).orderBy("class_rank").show()


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a CSV folder, tune and compare the classifiers, and save the champion."""
    training = application.TrainingRun(
        options.csv_folder,
        options.output,
        usual_searches(options.families),
        _settings(options),
        repeat_search=not options.keep_best_point,
    )
    report = application.train_champion(spark, training)
    print_settings(spark, f"{options.output}/tuning")
    report.orderBy("search_id").select(*_REPORT_COLUMNS).show(
        truncate=False, vertical=True
    )


def promote(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retrain the served family on a CSV folder, and publish whichever model does better."""
    beats = spark.read.schema(SCHEMAS["beats"]).parquet(options.archive)
    comparison = application.retrain_and_promote(
        options.csv_folder, beats, options.models, options.output, _settings(options)
    )
    comparison.select(
        "role", "model_id", "family", *PARAM_GRID_COLUMNS, "f1", "serving"
    ).show()


def serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify the live lines that arrive in a folder with the newest saved model."""
    arrivals = Arrivals(
        options.bytes_per_core, options.files_per_batch, options.memory_days
    )
    feed = (text_feed if options.text else folder_feed)(
        spark, options.feed_folder, arrivals
    )
    models = options.models or f"{options.output}/models"
    application.serve(
        feed, models, options.output, _trigger_from_options(options), echo=options.echo
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, then serve the champion. A restart goes on where the last run stopped."""
    train(spark, options)
    serve(spark, options)


def console(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify the lines of a TCP socket and print the first predictions of each batch."""
    feed = read_socket_feed(spark, options.host, options.port)
    output = new_scratch_path(spark, "console")
    application.serve(
        feed, options.models, output, _trigger_from_options(options), echo=True
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a warehouse folder, and show or save its result."""
    function = get_named_queries()[options.name]
    if "output" in inspect.signature(function).parameters:
        if not options.output:
            raise SystemExit(
                f"{options.name} needs --output, to keep its tables or models."
            )
        function = partial(function, output=options.output)
    elif options.output:
        raise SystemExit(
            f"{options.name} takes no --output. Use --save for its result."
        )
    result = function(spark, options.data_dir)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _shape_from_options(options: argparse.Namespace) -> SignalShape:
    return SignalShape(options.width, options.classes)


def _settings(options: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        _shape_from_options(options),
        **{name: getattr(options, name) for name in _SETTINGS_HELP},
    )


def _trigger_from_options(options: argparse.Namespace) -> Pace:
    return Pace(options.interval, None if options.until_caught_up else options.seconds)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pulsegrid", description="Heartbeat classifiers on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *option_sets: Callable) -> argparse.ArgumentParser:
        summary = command.__doc__
        own = commands.add_parser(command.__name__, help=summary, description=summary)
        own.set_defaults(command=command)
        for add_options in option_sets:
            add_options(own)
        return own

    add(ingest, _csv_options, _output_option)
    add(train, _csv_options, _output_option, _training_options)
    add(promote, _csv_options, _incumbent_options, _output_option, _settings_options)

    serving = add(serve, _feed_options, _output_option, _pace_options)
    serving.add_argument("--models", help="the model store (default: OUTPUT/models)")

    both = add(
        run,
        _csv_options,
        _feed_options,
        _output_option,
        _training_options,
        _pace_options,
    )
    both.set_defaults(models=None)

    preview = add(console, _pace_options)
    preview.add_argument("models", help="the model store")
    preview.add_argument("--host", default=DEFAULT_HOST)
    preview.add_argument("--port", type=int, default=DEFAULT_PORT)

    report = add(query)
    report.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    report.add_argument("data_dir", help="the folder of Parquet tables")
    report.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    report.add_argument(
        "--output", metavar="FOLDER", help="where a job keeps its tables or models"
    )
    return parser


def _csv_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "csv_folder", help="headerless files: the samples, then the class"
    )
    parser.add_argument(
        "--width", type=int, default=HEARTBEAT.width, help="samples per signal"
    )
    parser.add_argument(
        "--classes", type=int, default=HEARTBEAT.n_classes, help="how many classes"
    )


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "output", help="the job's folder; give the same one again to resume"
    )


def _incumbent_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "archive", help="the Parquet table of beats on which models are compared"
    )
    parser.add_argument(
        "models", help="the model store whose newest model is being served"
    )


def _settings_options(parser: argparse.ArgumentParser) -> None:
    for name, meaning in _SETTINGS_HELP.items():
        option = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULT_SETTINGS, name)
        parser.add_argument(option, type=type(default), default=default, help=meaning)


def _training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--families", nargs="+", choices=MODEL_FAMILIES, default=MODEL_FAMILIES
    )
    _settings_options(parser)
    parser.add_argument(
        "--keep-best-point",
        action="store_true",
        help="refit the champion's best parameters on all beats instead of repeating its search",
    )


def _feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("feed_folder", help="where Parquet files of live lines arrive")
    parser.add_argument(
        "--text", action="store_true", help="the files are plain lines instead"
    )
    parser.add_argument(
        "--bytes-per-core",
        type=int,
        default=LOW_LATENCY.bytes_per_core,
        help="the limit of a batch",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="a limit in place of --bytes-per-core"
    )
    parser.add_argument(
        "--memory-days",
        type=int,
        default=LOW_LATENCY.memory_days,
        help="ignore and forget older files",
    )
    parser.add_argument(
        "--echo", action="store_true", help="print each batch's first predictions"
    )


def _pace_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval", type=float, default=LIVE.interval_s, help="seconds per batch"
    )
    end = parser.add_mutually_exclusive_group()
    end.add_argument(
        "--seconds", type=float, default=LIVE.time_limit_s, help="time limit, or inf"
    )
    end.add_argument(
        "--until-caught-up", action="store_true", help="stop when no line is waiting"
    )
