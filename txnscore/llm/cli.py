"""Command-line interface for corpus preparation: one command per operator, with its parameters as options.

Tables and models are passed as directory paths. Results go to a new directory; nothing is ever overwritten.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from txnscore.cli import SESSION_DEFAULTS, setting
from txnscore.llm import (
    chat,
    decontamination,
    line_dedup,
    model_store,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeats,
    token_files,
    toxicity,
)
from txnscore.llm.kernels.line_crf import LineField
from txnscore.sources import files


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence with its `doc_ids`, `lengths` and `ids`."""
    return packing.assemble_sequences(
        packing.pack(
            packing.tokenize_into_pieces(docs, tokenizer_path, end_id, capacity),
            capacity,
        )
    )


def format_chats(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Replay a chat event log and render the final messages as `text` with `loss_spans`."""
    return chat.render(chat.replay_events(events), trained_role=trained_role)


COMMANDS: dict[str, Callable] = {
    "fit-toxicity": toxicity.fit_toxicity,
    "score-toxicity": toxicity.score_toxicity,
    "fit-quality": quality.fit_quality,
    "score-quality": quality.score_quality,
    "dedup-lines": line_dedup.dedup_lines,
    "group-near-duplicates": near_duplicates.group_near_duplicates,
    "similar-pairs": near_duplicates.similar_pairs,
    "remove-repeats": repeats.remove_repeats,
    "list-repeats": repeats.repeat_groups,
    "find-contamination": decontamination.find_contamination,
    "pack": pack_documents,
    "write-tokens": token_files.write_token_files,
    "format-chats": format_chats,
    "index-vectors": neighbours.build_index,
    "search-vectors": neighbours.search,
    "measure-recall": neighbours.measure_recall,
}

# Readers load an argument from a directory and writers save a result to one. Both are keyed by type annotation.
_READERS = {
    DataFrame: lambda spark, path: spark.read.parquet(path),
    toxicity.ToxicityModel: model_store.load_toxicity,
    LineField | None: model_store.load_quality,
}
_WRITERS = {
    DataFrame: lambda _, df, path: df.write.parquet(path),
    toxicity.ToxicityModel: model_store.save_toxicity,
    LineField | None: model_store.save_quality,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="txnscore.llm", description="Prepare text corpora for training."
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        signature = inspect.signature(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for param in signature.parameters.values():
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_argparse_kwargs(param)
            )
        if signature.return_annotation in _WRITERS:
            subparser.add_argument(
                "--output",
                required=True,
                metavar="FOLDER",
                help="new folder for the result",
            )
    return parser


def _argparse_kwargs(param: inspect.Parameter) -> dict:
    if param.annotation in _READERS:
        return {"required": True, "metavar": "FOLDER"}
    if param.default is param.empty:
        return {"required": True, "type": param.annotation}
    return {
        "default": param.default,
        "type": param.annotation,
        "help": "default: %(default)s",
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    conf = SESSION_DEFAULTS | dict(options.pop("conf"))
    spark = (
        SparkSession.builder.appName(f"txnscore.llm {command}")
        .config(map=conf)
        .getOrCreate()
    )
    signature = inspect.signature(COMMANDS[command])
    output_dir = options.pop("output", None)
    if output_dir is not None and files.exists(spark, output_dir):
        raise FileExistsError(f"won't replace {output_dir}")

    for name, param in signature.parameters.items():
        if param.annotation in _READERS:
            options[name] = _READERS[param.annotation](spark, options[name])
    result = COMMANDS[command](**options)
    if output_dir is not None:
        _WRITERS[signature.return_annotation](spark, result, output_dir)
    elif result is not None:
        print(result)
