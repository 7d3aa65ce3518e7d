"""Command-line interface: ``shelfmine <name> <input_dir> [options]`` runs any analysis, job or streaming query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from shelfmine.jobs import (
    book_models,
    book_study,
    classification,
    comparison,
    ingest,
    single_method,
    stores,
    topic_models,
    topic_posteriors,
)
from shelfmine.operators.ranking import sort_rows
from shelfmine.plans import (
    books,
    charts,
    estimates,
    matrices,
    phrases,
    quotes,
    sentiment,
    topic_fits,
    topic_reports,
    word_lists,
    words,
)
from shelfmine.session import build_session, preferring
from shelfmine.sources.library import CustomStopWords, SchemaError
from shelfmine.sources.line_store import STORE_SETTING
from shelfmine.streaming import files, lines, outline
from shelfmine.streaming.runner import StreamSource
from shelfmine.topics.fitting import FITTERS

_MODULES = (
    *(
        book_study,
        comparison,
        single_method,
        topic_models,
        topic_posteriors,
        book_models,
        classification,
    ),
    *(ingest, stores),
    *(
        books,
        word_lists,
        words,
        charts,
        phrases,
        quotes,
        sentiment,
        matrices,
        topic_fits,
        topic_reports,
        estimates,
    ),
    *(lines, outline, files),
)

# Keyword arguments for argparse's add_argument, keyed by subcommand parameter name.
_OPTIONS = {
    "output_dir": {
        "help": "folder for the stored tables (default: a new one under spark.checkpoint.dir)"
    },
    "book_ids": {"type": int, "nargs": "+", "help": "only these books"},
    "heading": {
        "help": "regular expression for the lines that open a chapter (default: %(default)r)"
    },
    "titles": {
        "nargs": "+",
        "help": "exact titles to use in place of the reading list",
    },
    "text_dir": {"help": "folder or glob of text files"},
    "list_file": {"help": "the word list to load"},
    "lexicon": {"help": "name of the lexicon's table in the input folder"},
    "searches": {"nargs": "+", "help": "what to search for"},
    "sample_size": {"type": int, "help": "quotes per search"},
    "topics": {"type": int, "help": "number of topics"},
    "topic_counts": {"type": int, "nargs": "+", "help": "numbers of topics to try"},
    "iterations": {
        "type": int,
        "help": "most passes over the corpus; a fit that converges stops earlier",
    },
    "threshold": {
        "type": int,
        "help": "count above which a word gets a bar or is black (default: %(default)s)",
    },
    "top_words": {
        "type": int,
        "help": "words per chart, ties aside (default: %(default)s)",
    },
    "model_id": {
        "type": int,
        "help": "the model to apply, or the id under which to store one",
    },
    "corpus": {
        "choices": list(book_models.BOOK_CORPORA),
        "help": "the books to model (default: both)",
    },
    "kind": {"choices": list(FITTERS), "help": "the kind of topic model"},
    "lda_tolerance": {
        "type": float,
        "help": "relative change of the log-likelihood at which LDA has converged",
    },
    "lda_iterations": {"type": int, "help": "most iterations of LDA"},
    "correlated_tolerance": {
        "type": float,
        "help": "the same for the correlated model",
    },
    "correlated_iterations": {
        "type": int,
        "help": "most iterations of the correlated model",
    },
    "words": {"nargs": "*", "help": "words to remove from every book"},
    "names": {
        "help": "Parquet table of book_id and word, to remove in place of the names that are found"
    },
    "cloud_threshold": {
        "type": int,
        "help": "count above which a word is black (default: %(default)s)",
    },
    "bar_threshold": {
        "type": int,
        "help": "count above which a word gets a bar (default: %(default)s)",
    },
    "model_dir": {
        "help": "output folder of an earlier fit, whose model is used instead of the imported ones"
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "ISO timestamp of the last refresh",
    },
    "burn_in": {
        "type": int,
        "help": "sweeps of a Gibbs chain before any state is kept (default: %(default)s)",
    },
    "sweeps": {"type": int, "help": "sweeps after the burn-in (default: %(default)s)"},
    "spacing": {
        "type": int,
        "help": "sweeps from one kept state to the next (default: %(default)s)",
    },
    "penalty": {
        "type": float,
        "help": "factor of half the squared weights in the loss (default: %(default)s)",
    },
    "min_books": {
        "type": int,
        "help": "books in which a word must occur to count (default: %(default)s)",
    },
    "store_dir": {"help": "folder of the store of lines"},
    "buckets": {
        "type": int,
        "help": "buckets of a new store (default: from the size of its first load)",
    },
    "index_dir": {"help": "folder of the search index"},
    "seed": {"type": int, "help": "seed of fits and samples"},
}


def discover_subcommands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first two parameters are ``spark`` and ``input_dir``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def get_standalone_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the subcommands that have no required options. The others operate on previously stored data."""
    return {
        name: function
        for name, function in discover_subcommands().items()
        if all(
            parameter.default is not parameter.empty
            for parameter in _get_option_parameters(function)
        )
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subparser per `discover_subcommands` entry and options for its parameters."""
    parser = argparse.ArgumentParser(
        prog="shelfmine", description="Text mining for large libraries of books."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="<name>", required=True)
    for name, function in discover_subcommands().items():
        description = inspect.getdoc(function).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
        subparser.add_argument(
            "--sort",
            nargs="+",
            default=[],
            metavar="COLUMN[:desc]",
            help="order of the result",
        )
        subparser.add_argument(
            "--line-store",
            help="store of lines to read in place of the table book_lines",
        )
        for parameter in _get_option_parameters(function):
            if parameter.name == "feed":
                subparser.add_argument(
                    "--inbox",
                    help="folder of arriving files (default: replay the stored table)",
                )
                subparser.add_argument(
                    "--files-per-batch", type=int, default=StreamSource.files_per_batch
                )
                subparser.add_argument(
                    "--interval",
                    help='keep running with this trigger, such as "1 minute"',
                )
            elif parameter.name == "own":
                subparser.add_argument(
                    "--stop-words",
                    nargs="+",
                    default=(),
                    help="further words to leave out",
                )
                subparser.add_argument(
                    "--book-stop-list",
                    help="Parquet table of book_id and word, to leave out per book",
                )
            else:
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    required=required,
                    **_OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then write its result as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    save_path = options.pop("save")
    sort_columns = options.pop("sort")
    if "inbox" in options:
        options["feed"] = StreamSource(
            options.pop("inbox"),
            options.pop("files_per_batch"),
            options.pop("interval"),
        )
    if "stop_words" in options:
        options["own"] = CustomStopWords(
            options.pop("stop_words"), options.pop("book_stop_list")
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfmine").setLevel(logging.INFO)
    spark = build_session(f"shelfmine {command}")
    line_store_path = options.pop("line_store")
    try:
        with preferring(
            spark, {STORE_SETTING: line_store_path} if line_store_path else {}
        ):
            result_df = sort_rows(
                discover_subcommands()[command](spark, **options), sort_columns
            )
    except (FileNotFoundError, SchemaError) as exc:
        raise SystemExit(f"shelfmine: {exc}") from exc
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=60)


def _get_option_parameters(
    function: Callable[..., DataFrame],
) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[2:]
