"""Run one corpus operator: read documents from Parquet, and write its output to a new folder."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartwake.llm import (
    cross_entropy,
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    packing,
    quality,
    repeated_spans,
    simhash,
    token_files,
)
from cartwake.session import build_session

_OPTIONS = {
    "--benchmark": {"help": "items in Parquet, with item_id and text"},
    "--labels": {"help": "labels in Parquet, with doc_id and a quality of 0 or 1"},
    "--target": {"help": "a SQL condition that picks the documents to resemble"},
    "--tokenizer": {"help": "a JSON file of the tokenizers library, on this machine"},
    "--end-id": {"type": int, "help": "the token id that ends each document"},
}


def _keep_languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep documents that match one of the languages in the lang column."""
    profiles = language_id.fit_profiles(docs)
    min_scores = language_id.fit_min_scores(docs, profiles)
    return language_id.drop_unknown_languages(docs, profiles, min_scores)


def _drop_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate documents, ignoring differences in whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def _drop_near_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return simhash.drop_near_copies(docs)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark)
    )


def _cut_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once."""
    return repeated_spans.remove_repeated_spans(docs)


def _scan_licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the licenses that each document names or quotes."""
    return licenses.scan_licenses(docs)


def _score_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a quality model on labelled documents and score all documents."""
    return quality.score_quality(docs, docs.sparkSession.read.parquet(args.labels))


def _score_likeness(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score documents by cross-entropy difference; lower is closer to the target."""
    return cross_entropy.score_cross_entropy(docs, expr(args.target))


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Write training sequences of 1,024 tokens with their boundary records."""
    return packing.pack_sequences(
        docs, args.tokenizer, end_id=args.end_id, pad_id=args.end_id
    )


def _tokenize(docs: DataFrame, args: Namespace) -> None:
    """Tokenize documents and write random-access token files."""
    token_files.write_token_files(docs, args.output, args.tokenizer, args.end_id)


# Each command either returns a DataFrame to write as Parquet or writes its own files.
_COMMANDS = {
    _keep_languages: (),
    _drop_copies: (),
    _drop_near_copies: (),
    _decontaminate: ("--benchmark",),
    _cut_repeats: (),
    _scan_licenses: (),
    _score_quality: ("--labels",),
    _score_likeness: ("--target",),
    _pack: ("--tokenizer", "--end-id"),
    _tokenize: ("--tokenizer", "--end-id"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="cartwake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__[1:].replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "documents", help="documents in Parquet, with doc_id and text"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
        for option in options:
            subparser.add_argument(option, required=True, **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    result_df = args.run(spark.read.parquet(args.documents), args)
    if result_df is not None:
        result_df.write.parquet(args.output)
