"""Command-line interface: one command per batch job, one for streaming jobs and one for predefined queries."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from txnscore import queries
from txnscore.models.forest_training import checked_tree_count
from txnscore.models.tuning import METRICS
from txnscore.plans import (
    backtest,
    experiment,
    explore,
    features,
    full_run,
    predict,
    promotion,
    quarantine,
    selection,
    training,
    tuning,
)
from txnscore.sources.tables import overwrite_parquet
from txnscore.streaming.base import UpsertingStream
from txnscore.streaming.requests import (
    CurrentResponses,
    HourlyRequests,
    RequestStream,
    ResponseLog,
)
from txnscore.streaming.transactions import ClassProfile, ConfusionCounts, CsvIngest

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job runs dozens of wide query plans, so cache their generated code and avoid the debugging overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

STREAMS = {
    "responses": ResponseLog,
    "current-responses": CurrentResponses,
    "hourly-requests": HourlyRequests,
    "csv-ingest": CsvIngest,
    "class-profile": ClassProfile,
    "confusion": ConfusionCounts,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `txnscore.queries` that take a `data_dir`, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> None:
    """Run a predefined query and write the result as Parquet under the query name, or show its first rows."""
    result_df = discover_queries()[name](spark, data_dir)
    if output_dir:
        overwrite_parquet(result_df, f"{output_dir}/{name}")
    else:
        result_df.show(50)


def run_stream(
    spark: SparkSession,
    kind: str,
    inbox: str,
    output_dir: str,
    model_path: str | None = None,
    interval: str | None = None,
    max_bytes_per_batch: int | None = None,
) -> None:
    """Run a stream until all available input is processed or, with a trigger interval, until it is stopped."""
    needs_model = issubclass(STREAMS[kind], RequestStream)
    if needs_model != bool(model_path):
        raise ValueError(
            f"the {kind} stream takes {'a' if needs_model else 'no'} model"
        )
    model_args = [model_path] if needs_model else []
    stream = STREAMS[kind](
        spark, inbox, output_dir, *model_args, max_bytes_per_batch=max_bytes_per_batch
    )
    stream.start(interval).awaitTermination()


def run_snapshot(spark: SparkSession, kind: str, output_dir: str) -> None:
    """Export a stream's table to `snapshot` as plain Parquet with one row per key. Safe while the stream runs."""
    if not issubclass(STREAMS[kind], UpsertingStream):
        raise ValueError(f"the {kind} stream's table is plain Parquet already")
    overwrite_parquet(
        STREAMS[kind].table_in(spark, output_dir).read(), f"{output_dir}/snapshot"
    )


def grid_point(text: str) -> dict[str, int]:
    """Parse random forest hyperparameters such as num_trees=20,max_depth=8."""
    return {name: int(value) for name, value in map(setting, text.split(","))}


def tree_count(text: str) -> int:
    """Parse and validate a tree count argument."""
    return checked_tree_count(int(text))


def setting(text: str) -> tuple[str, str]:
    """Parse a NAME=VALUE argument, such as a Spark config entry."""
    name, value = text.split("=", 1)
    return name, value


COMMANDS = {
    "land": explore.run_land,
    "ingest": explore.run_ingest,
    "explore": explore.run_explore,
    "quarantine": quarantine.run_quarantine,
    "features": features.run_features,
    "logistic": training.run_logistic,
    "forest": training.run_forest,
    "compare": training.run_comparison,
    "experiment": experiment.run_experiment,
    "sweep": experiment.run_sweep,
    "tune": tuning.run_tuning,
    "search": tuning.run_grid_search,
    "select": selection.run_selection,
    "promote": promotion.run_promotion,
    "backtest": backtest.run_backtest,
    "predict": predict.run_predict,
    "run-all": full_run.run_all,
    "stream": run_stream,
    "snapshot": run_snapshot,
    "query": run_query,
}

# Each parameter of a command's function maps to a CLI option. Parameters without a default are required.
_OPTIONS = {
    "csv_dir": ("--csv", {"help": "folder of headed CSV files"}),
    "lines_path": ("--lines", {"help": "Parquet table of CSV lines"}),
    "transactions_path": ("--transactions", {"help": "Parquet table of transactions"}),
    "requests_path": ("--requests", {"help": "Parquet table of scoring requests"}),
    "data_dir": ("--data", {"help": "folder that holds the input tables"}),
    "inbox": ("--inbox", {"help": "folder in which files arrive"}),
    "output_dir": ("--output", {"help": "folder for the results"}),
    "log_path": ("--log", {"help": "folder of the run log"}),
    "model_path": ("--model", {"help": "location of the stored forest"}),
    "model_name": (
        "--model-name",
        {"help": "which forest to take from a table of nodes"},
    ),
    "num_trees": ("--num-trees", {"help": "size of the forest", "type": tree_count}),
    "tree_counts": (
        "--tree-counts",
        {"help": "forest sizes to try", "type": tree_count, "nargs": "+"},
    ),
    "features": (
        "--features",
        {"help": "features to train on, in the order of requests", "nargs": "+"},
    ),
    "pick": (
        "--pick",
        {
            "help": "train on so many of the features that best separate fraud",
            "type": int,
        },
    ),
    "grid": (
        "--grid",
        {
            "help": "points such as num_trees=20,max_depth=8",
            "type": grid_point,
            "nargs": "+",
        },
    ),
    "metric": ("--metric", {"help": "what to rate candidates by", "choices": METRICS}),
    "cutoffs": (
        "--cutoffs",
        {"help": "times in seconds at which to retrain", "type": int, "nargs": "+"},
    ),
    "separator": (
        "--separator",
        {"help": "what separates the fields of the CSV files"},
    ),
    "table": ("--table", {"help": "catalog table to replace"}),
    "sweep": ("--name", {"help": "name under which the sweep resumes"}),
    "max_runs": ("--max-runs", {"help": "stop after so many runs", "type": int}),
    "profile": (
        "--profile",
        {
            "help": "also store the profile of the explored table",
            "action": "store_true",
        },
    ),
    "charts": (
        "--charts",
        {
            "help": "also store density curves, scatter grid and trend band",
            "action": "store_true",
        },
    ),
    "kind": ("--kind", {"help": "which stream to run", "choices": STREAMS}),
    "interval": (
        "--interval",
        {"help": "keep running, with a batch this often, such as '1 minute'"},
    ),
    "max_bytes_per_batch": (
        "--max-bytes-per-batch",
        {"help": "bound on the input of one batch", "type": int},
    ),
    "name": (
        "--name",
        {
            "help": "which query to run",
            "choices": sorted(discover_queries()),
            "metavar": "QUERY",
        },
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="txnscore", description="Profile, model and score card transactions."
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for param in list(inspect.signature(function).parameters.values())[1:]:
            flag, option_kwargs = _OPTIONS[param.name]
            required_or_default = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                flag, dest=param.name, **option_kwargs, **required_or_default
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txnscore").setLevel(logging.INFO)
    command = options.pop("command")
    conf = SESSION_DEFAULTS | dict(options.pop("conf"))
    COMMANDS[command](
        SparkSession.builder.appName(f"txnscore {command}")
        .config(map=conf)
        .getOrCreate(),
        **options,
    )
