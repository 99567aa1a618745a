"""Command-line interface: ``python -m tallyshelf <command> ...``."""

import argparse
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from tallyshelf.cli import commands
from tallyshelf.operators.change_rules import Rule, Rules
from tallyshelf.plans import books, products, sales, songs
from tallyshelf.plans.loads import QUARANTINE, BadDeliveryError
from tallyshelf.queries.catalogue import QUERIES
from tallyshelf.session import build_session
from tallyshelf.sinks.json_lines import JsonLayout
from tallyshelf.sources.formats import PAIR_SEPARATOR, RECORD_SEPARATOR
from tallyshelf.storage.store import PARQUET

FILES_HELP = (
    "a file, a folder of files, or a table of files whose path ends in .parquet"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the directories of each output."""
    args = _build_parser().parse_args(argv)
    try:
        store = args.run(build_session(args.master), args)
    except (BadDeliveryError, products.LateCommandsError) as error:
        raise SystemExit(str(error)) from None
    for name in store.outputs:
        print(name, *store.folders(name), sep="\t")
        if change_dirs := store.change_folders(name):
            print(f"{name} (changes to merge in)", *change_dirs, sep="\t")
    if QUARANTINE in store and (quarantined_count := store.read(QUARANTINE).count()):
        print(
            f"Warning: the quarantine holds {quarantined_count} entries",
            file=sys.stderr,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyshelf", description="Load and report on shop records."
    )
    parser.add_argument(
        "--master", help="the Spark master, if it is not configured elsewhere"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *input_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in input_flags:
            subparser.add_argument(flag, required=True, help=FILES_HELP)
        subparser.add_argument(
            "--output", required=True, help="the folder to publish in"
        )
        return subparser

    books_parser = add_command("books", commands.books, "--books")
    _number(
        books_parser, "--top", int, books.TOP_BOOKS, "how many books each list holds"
    )
    _number(
        books_parser,
        "--pages-over",
        int,
        books.LONG_BOOK_PAGES,
        "what makes a book long",
    )

    sales_parser = add_command("sales", commands.sales, "--books", "--sales")
    _number(
        sales_parser,
        "--top",
        int,
        sales.TOP_TITLES,
        "how many most viewed books to list",
    )

    songs_parser = add_command(
        "songs", commands.songs, "--text-songs", "--packed-songs"
    )
    _number(
        songs_parser, "--top", int, songs.TOP_SONGS, "how many longest songs to list"
    )
    _number(
        songs_parser,
        "--tempo-over",
        float,
        songs.FAST_TEMPO_BPM,
        "what makes a song fast",
    )

    products_parser = add_command(
        "products", commands.products, "--products", "--updates"
    )
    _number(
        products_parser,
        "--top",
        int,
        products.TOP_PRODUCTS,
        "how many most updated rows to list",
    )
    _number(
        products_parser,
        "--price-under",
        float,
        products.LOW_PRICE_THRESHOLD,
        "what makes a product cheap",
    )

    load_parser = add_command("load", commands.load)
    _add_choice_argument(
        load_parser,
        {name: load_table for name, (load_table, _) in commands.LOADS.items()},
    )
    load_parser.add_argument(
        "--files", required=True, nargs="+", help=f"for each feed, {FILES_HELP}"
    )

    append_parser = add_command("append", commands.append, "--files")
    append_parser.add_argument(
        "--id-column", default="id", help="use seq for a change log"
    )

    merge_log_parser = add_command("merge-log", commands.merge_log)
    merge_log_parser.add_argument(
        "--products", required=True, nargs="+", help="Parquet opening stock"
    )
    merge_log_parser.add_argument(
        "--updates", required=True, nargs="+", help="Parquet change log"
    )
    _number(
        merge_log_parser,
        "--batches",
        int,
        products.MERGE_BATCHES,
        "how many commits to make",
    )

    merge_books_parser = add_command("merge-books", commands.merge_books, "--files")
    merge_books_parser.add_argument(
        "--catalogue", required=True, nargs="+", help="Parquet opening books"
    )

    derive_log_parser = add_command("derive-log", commands.derive_log, "--files")
    derive_log_parser.add_argument(
        "--products", required=True, nargs="+", help="Parquet stored products"
    )

    add_command("song-master", commands.song_master, "--text-songs", "--packed-songs")

    query_parser = add_command("query", commands.query)
    _add_choice_argument(query_parser, QUERIES)
    query_parser.add_argument(
        "--format", choices=[PARQUET, *map(str, JsonLayout)], default=PARQUET
    )

    stream_parser = add_command("stream", commands.stream)
    _add_choice_argument(
        stream_parser, {name: job.start for name, job in commands.STREAMS.items()}
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without one, stop when caught up"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that a batch takes on"
    )

    scan_text_parser = add_command("scan-text", commands.scan_text, "--files")
    scan_text_parser.add_argument(
        "--record-separator", default=RECORD_SEPARATOR, help="ends a record"
    )
    scan_text_parser.add_argument(
        "--pair-separator", default=PAIR_SEPARATOR, help="ends a key"
    )

    audit_parser = add_command("audit", commands.audit, "--files")
    compact_parser = add_command("compact", commands.compact)
    add_command("outputs", commands.outputs)

    for subparser in (query_parser, stream_parser):
        subparser.add_argument(
            "--tables", required=True, help="the folder of the Parquet tables"
        )
    for subparser in (append_parser, compact_parser):
        subparser.add_argument(
            "--table", required=True, help="the name of the stored table"
        )
    for subparser in (append_parser, audit_parser):
        subparser.add_argument("--feed", required=True, choices=commands.FEEDS)
    for subparser in (products_parser, merge_log_parser):
        subparser.add_argument(
            "--rules",
            type=_load_rules,
            default=products.STOCK_RULES,
            help="a JSON file of rules",
        )
    for subparser in (
        books_parser,
        sales_parser,
        songs_parser,
        products_parser,
        load_parser,
        append_parser,
    ):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail on bad input instead of quarantining it",
        )
    return parser


def _number(
    parser: argparse.ArgumentParser,
    flag: str,
    value_type: type,
    default: float,
    help_text: str,
) -> None:
    parser.add_argument(
        flag, type=value_type, default=default, help=f"{help_text} (default: {default})"
    )


def _add_choice_argument(
    parser: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> None:
    """Add a positional argument to select one of ``functions``, summarizing each in the help."""
    parser.add_argument(
        "name", choices=functions, metavar="name", help="one of those below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {func.__doc__.splitlines()[0]}"
        for name, func in functions.items()
    )


def _load_rules(path: str) -> Rules:
    try:
        rules_config = json.loads(Path(path).read_text(encoding="utf-8"))
        return {method: Rule(**rule) for method, rule in rules_config.items()}
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from None
