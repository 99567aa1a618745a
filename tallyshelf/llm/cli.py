"""Run one corpus operator on a Parquet table."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyshelf.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from tallyshelf.llm.language_model import TextModel
from tallyshelf.llm.licenses import scan_licenses
from tallyshelf.llm.mixing import apply_mix, named_weights, plan_mix
from tallyshelf.llm.near_duplicates import near_duplicate_groups
from tallyshelf.llm.packing import pack_documents
from tallyshelf.llm.token_counts import PieceAutomaton, count_tokens
from tallyshelf.llm.token_files import write_token_files
from tallyshelf.llm.tokenizer import TextEncoder
from tallyshelf.llm.top_k_search import top_k_search
from tallyshelf.llm.toxicity import fit_toxicity, score_toxicity
from tallyshelf.llm.vector_duplicates import duplicate_vector_groups
from tallyshelf.session import build_session
from tallyshelf.storage.scratch import scratch_scope
from tallyshelf.storage.store import Store

# Gives the table to commit, or nothing if it writes files of its own.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Commit a command's result under its name in ``--output``, and print where it lies."""
    args = _build_parser().parse_args(arguments)
    spark = build_session()
    with scratch_scope():
        result = args.run(spark.read.parquet(args.input), args)
        if result is None:
            print(args.output)
        else:
            store = Store(spark, args.output)
            store.publish(args.command, result)
            print(*store.folders(args.command))


def languages(documents: DataFrame, args: Namespace) -> DataFrame:
    """Tell the language of the documents, or of web pages by a model of the documents."""
    model = TextModel.fit(documents)
    if args.pages:
        pages = documents.sparkSession.read.parquet(args.pages)
        return identify_languages(extract_page_evidence(pages), model, ["page_id"])
    return identify_languages(extract_document_evidence(documents), model, ["doc_id"])


def toxicity(documents: DataFrame, args: Namespace) -> DataFrame:
    """Score every document by a model of the labelled ones."""
    labels = documents.sparkSession.read.parquet(args.labels)
    return score_toxicity(
        documents, fit_toxicity(documents, labels, args.max_training_rows)
    )


def licenses(documents: DataFrame, args: Namespace) -> DataFrame:
    """Find licence notices and where they stand."""
    return scan_licenses(documents, min_score=args.min_score)


def near_duplicates(documents: DataFrame, args: Namespace) -> DataFrame:
    """Group the documents that share most of their shingles."""
    return near_duplicate_groups(documents, args.shingle_words, args.threshold)


def vector_duplicates(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Group embeddings by their cosine."""
    return duplicate_vector_groups(embeddings, args.threshold, args.within)


def search(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Find the embeddings that have the largest inner products with each query."""
    queries = embeddings.sparkSession.read.parquet(args.queries)
    return top_k_search(queries, embeddings, args.k, args.exclude_own)


def mix(documents: DataFrame, args: Namespace) -> DataFrame:
    """Sample and repeat documents so that their sources meet given weights."""
    weights = named_weights(dict(args.weight), args.other_weight)
    plan = plan_mix(documents, weights, args.share, args.max_repeats, args.seed)
    return apply_mix(documents, plan)


def token_counts(documents: DataFrame, args: Namespace) -> DataFrame:
    """Count each document's greedy word pieces."""
    return count_tokens(documents, PieceAutomaton.from_sentencepiece(args.vocabulary))


def pack(documents: DataFrame, args: Namespace) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    encoder = TextEncoder(documents.sparkSession, args.tokenizer, args.end_id)
    return pack_documents(
        documents, encoder, args.tiers, args.step_tokens, args.devices
    )


def token_files(documents: DataFrame, args: Namespace) -> None:
    """Write the documents' token ids, Huffman-coded, into a new folder."""
    encoder = TextEncoder(documents.sparkSession, args.tokenizer, args.end_id)
    write_token_files(documents, args.output, encoder)


def source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tallyshelf.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Command, table: str = "documents", tokenizes: bool = False
    ) -> Callable:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        own.add_argument("--input", required=True, help=f"a Parquet table of {table}")
        own.add_argument("--output", required=True, help="the folder for the result")
        if tokenizes:
            own.add_argument(
                "--tokenizer", required=True, help="a file of the tokenizers library"
            )
            own.add_argument(
                "--end-id", type=int, required=True, help="the id after each document"
            )
        return own.add_argument

    option = command(languages)
    option("--pages", help="a Parquet table of page_id, url and html")

    option = command(toxicity)
    option("--labels", required=True, help="a Parquet table of doc_id and toxic")
    option("--max-training-rows", type=int, default=20_000)

    option = command(licenses)
    option(
        "--min-score",
        type=float,
        default=0.6,
        help="how much of a notice must be there",
    )

    option = command(near_duplicates)
    option("--shingle-words", type=int, default=5)
    option(
        "--threshold",
        type=float,
        default=0.8,
        help="the least Jaccard similarity of a link",
    )

    option = command(vector_duplicates, "embeddings")
    option("--threshold", type=float, default=0.98, help="the least cosine of a link")
    option("--within", help="a column in which linked rows must agree")

    option = command(search, "embeddings")
    option("--queries", required=True, help="a Parquet table of vec_id and embedding")
    option("--k", type=int, default=20, help="the number of hits per query")
    option("--exclude-own", action="store_true", help="never find a query's own vec_id")

    option = command(mix)
    option(
        "--weight",
        type=source_weight,
        action="append",
        default=[],
        metavar="SOURCE=WEIGHT",
    )
    option(
        "--other-weight",
        type=float,
        default=1.0,
        help="the weight of each source not named",
    )
    option(
        "--share",
        type=float,
        default=1.0,
        help="the size of the mix over that of the corpus",
    )
    option("--max-repeats", type=float, default=3.0)
    option("--seed", type=int, default=0)

    option = command(token_counts)
    option("--vocabulary", required=True, help="a SentencePiece model")

    option = command(pack, tokenizes=True)
    option(
        "--tiers",
        type=int,
        nargs="+",
        default=[128, 256, 512, 1024],
        help="context sizes",
    )
    option("--step-tokens", type=int, default=32 * 1024)
    option("--devices", type=int, default=8)

    command(token_files, tokenizes=True)
    return parser
