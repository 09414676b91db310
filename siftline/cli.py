"""Command-line interface with one subcommand per job. Each prints its report as JSON."""

import json
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from siftline.errors import SiftlineError
from siftline.jobs import train as training
from siftline.jobs.pack import DEFAULT_BUNDLE, pack_model
from siftline.jobs.predict import predict_from_lists, score_dataset
from siftline.jobs.push import push_csv
from siftline.operators import splits
from siftline.plans.inputs import INPUT_LIST, OUTPUT_LIST, SERVING_MODEL, STATUS_STREAM
from siftline.plans.listing import discover_queries
from siftline.session import build_session
from siftline.sources.datasets import FORMATS, Columns, read_dataset
from siftline.sources.files import overwrite_table
from siftline.sources.journal import Journal
from siftline.sources.lists import Lists, ListStore
from siftline.sources.models import load_model
from siftline.sources.redis_lists import RedisJournal, RedisListStore
from siftline.sources.tables import SCHEMAS, stream_files
from siftline.streaming.topic import Scorer


def _create_list_store(spark: SparkSession, args: Namespace) -> Lists:
    return RedisListStore(spark) if args.redis else ListStore(spark, args.lists)


def _create_journal(spark: SparkSession, args: Namespace) -> Journal:
    return (
        RedisJournal(spark, args.journal, args.status_key)
        if args.redis
        else Journal(spark, args.journal)
    )


def _collect_first_rows(df: DataFrame, num_rows: int) -> list[dict]:
    return df.limit(num_rows).toArrow().to_pylist()


def push(spark: SparkSession, args: Namespace) -> dict:
    """Load a CSV file or folder into a list."""
    store = _create_list_store(spark, args)
    journal = _create_journal(spark, args)
    return push_csv(
        spark,
        args.csv,
        args.key,
        store,
        journal,
        args.flush,
        args.has_label,
        args.run_id,
    )


def train(spark: SparkSession, args: Namespace) -> dict:
    """Train, evaluate and save a model from labelled list items."""
    entries = _create_list_store(spark, args).read(args.in_key)
    return training.train_from_lists(
        entries, _create_journal(spark, args), args.model_dir
    ).report


def train_files(spark: SparkSession, args: Namespace) -> dict:
    """Train, evaluate and save the wide model directly from CSV or Parquet files."""
    journal = _create_journal(spark, args)
    columns = Columns(args.text_col, args.label_col, args.id_col)
    settings = replace(
        training.FILE_TRAINING_SETTINGS, test_share=args.test_size, seed=args.seed
    )
    return training.train_from_files(
        spark, args.input, args.format, journal, args.model_dir, columns, settings
    ).report


def predict(spark: SparkSession, args: Namespace) -> dict:
    """Score list items with a saved model and append the predictions to a list."""
    store = _create_list_store(spark, args)
    result = predict_from_lists(
        store.read(args.in_key),
        store,
        args.out_key,
        _create_journal(spark, args),
        args.model_dir,
        in_key=",".join(args.in_key),
        write_id=args.run_id,
        collapse_whitespace=args.collapse_whitespace,
    )
    return result.report


def score_files(spark: SparkSession, args: Namespace) -> dict:
    """Score CSV or Parquet files with a saved model and write the results to a Parquet table."""
    dataset = read_dataset(
        spark, args.input, args.format, Columns(args.text_col, None, args.id_col)
    )
    scores = score_dataset(
        dataset,
        load_model(spark, args.model_dir),
        _create_journal(spark, args),
        args.out,
    )
    return {"rows": scores.count(), "out": args.out}


def score_stream(spark: SparkSession, args: Namespace) -> dict:
    """Score topic records from a Parquet file stream, resuming from the last checkpoint."""
    job = Scorer(spark, args.out, load_model(spark, args.model_dir), args.forget_after)
    job.start(
        stream_files(spark, args.input, SCHEMAS["topic_records"]),
        interval=args.interval,
    ).awaitTermination()
    return {"out": job.output}


def pack(spark: SparkSession, args: Namespace) -> dict:
    """Bundle a model folder as a zip archive with metadata."""
    bundle = pack_model(spark, args.model_dir, args.out)
    return {
        "out": bundle.path,
        "bytes": bundle.n_bytes,
        "files": bundle.manifest.count(),
    }


def show_list(spark: SparkSession, args: Namespace) -> dict:
    """Show a list's length and its first items."""
    entries = _create_list_store(spark, args).read([args.key])
    return {
        "length": entries.count(),
        "items": [row.payload for row in entries.orderBy("pos").take(args.rows)],
    }


def show_status(spark: SparkSession, args: Namespace) -> dict:
    """Show the latest events in the status log."""
    return {
        "events": _collect_first_rows(
            _create_journal(spark, args).events().orderBy("entry_id", ascending=False),
            args.rows,
        )
    }


def queries(_: SparkSession | None, args: Namespace) -> dict:
    """List the named queries and their descriptions."""
    return {
        name: query_fn.__doc__.splitlines()[0]
        for name, query_fn in discover_queries().items()
    }


def query(spark: SparkSession, args: Namespace) -> dict:
    """Run a named query on a folder of tables and write its result as a Parquet table."""
    result = overwrite_table(discover_queries()[args.name](spark, args.input), args.out)
    return {
        "rows": result.count(),
        "out": args.out,
        "sample": _collect_first_rows(result, args.rows),
    }


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


COMMON_OPTIONS = {
    "--master": {"help": "Spark master, if the session's settings don't name one"},
    "--conf": {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
    "--lists": {
        "help": "folder of the list store (default: $SIFTLINE_LISTS, else ./lists)"
    },
    "--journal": {
        "default": "journal",
        "help": "folder of the status log and the quarantine",
    },
    "--redis": {
        "action": "store_true",
        "help": "use the lists on the server named by $REDIS_HOST instead",
    },
    "--status-key": {
        "default": STATUS_STREAM,
        "help": "with --redis, the stream that also gets the status events",
    },
}
OPTIONS = {
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of those that `siftline queries` lists",
    },
    "--csv": {"required": True, "help": "CSV file, folder or pattern"},
    "--key": {"required": True, "help": "name of the list"},
    "--flush": {"action": "store_true", "help": "empty the list first"},
    "--has-label": {
        "action": "store_true",
        "help": "require and load the label column",
    },
    "--in-key": {"nargs": "+", "default": [INPUT_LIST], "help": "input lists"},
    "--out-key": {"default": OUTPUT_LIST, "help": "list to append the predictions to"},
    "--model-dir": {"default": SERVING_MODEL, "help": "model folder"},
    "--collapse-whitespace": {
        "action": "store_true",
        "help": "collapse white space even if training didn't",
    },
    "--input": {"required": True, "help": "input file or folder"},
    "--format": {
        "default": "csv",
        "type": str.lower,
        "choices": FORMATS,
        "help": "format of the input",
    },
    "--text-col": {"default": Columns.text, "help": "name of the text column"},
    "--label-col": {"default": Columns.label, "help": "name of the label column"},
    "--id-col": {
        "default": Columns.id,
        "help": "name of the id column; ids are made if there is none",
    },
    "--test-size": {
        "type": float,
        "default": splits.FILE_TEST_FRACTION,
        "help": "share of rows to hold out",
    },
    "--seed": {"type": int, "default": splits.SEED, "help": "seed of the split"},
    "--out": {"required": True, "help": "where to write"},
    "--run-id": {
        "help": "name for this run; repeating a run under its name writes nothing twice"
    },
    "--interval": {
        "help": 'keep running, with a batch every so often, such as "1 minute"'
    },
    "--forget-after": {
        "help": 'how long to remember a record, such as "7 days" (default: no limit)'
    },
    "--rows": {"type": int, "default": 10, "help": "how many rows to show"},
}
OPTION_OVERRIDES = {
    pack: {"--out": {"default": DEFAULT_BUNDLE, "help": "the archive to write"}}
}
_DATASET_OPTIONS = ("--input", "--format", "--text-col", "--id-col")
SUBCOMMANDS = {
    push: ("--csv", "--key", "--flush", "--has-label", "--run-id"),
    train: ("--in-key", "--model-dir"),
    train_files: (
        *_DATASET_OPTIONS,
        "--label-col",
        "--test-size",
        "--seed",
        "--model-dir",
    ),
    predict: (
        "--in-key",
        "--out-key",
        "--model-dir",
        "--run-id",
        "--collapse-whitespace",
    ),
    score_files: (*_DATASET_OPTIONS, "--model-dir", "--out"),
    score_stream: ("--input", "--model-dir", "--out", "--interval", "--forget-after"),
    pack: ("--model-dir", "--out"),
    show_list: ("--key", "--rows"),
    show_status: ("--rows",),
    queries: (),
    query: ("name", "--input", "--out", "--rows"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="siftline",
        description="Train, evaluate and serve text classifiers on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in SUBCOMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*options, *COMMON_OPTIONS):
            subparser.add_argument(
                option,
                **(OPTIONS | COMMON_OPTIONS | OPTION_OVERRIDES.get(command, {}))[
                    option
                ],
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand, creating a Spark session if needed, and return the exit code."""
    args = build_parser().parse_args(argv)
    if spark is None and args.command is not queries:
        spark = build_session(master=args.master, settings=dict(args.conf))
    try:
        report = args.command(spark, args)
    except SiftlineError as error:
        print(f"siftline: {error}", file=sys.stderr)
        return 1
    print(json.dumps(report, ensure_ascii=False, indent=2, default=str))
    return 0
