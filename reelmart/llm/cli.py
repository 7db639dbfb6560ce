"""Run one corpus preparation step: read a table and write the result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.chat_format import TRAINED_ROLES, format_turns
from reelmart.llm.chat_layouts import normalize_turns
from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.language_id import (
    SAMPLE_ROWS,
    fit_language_model,
    load_language_model,
    predict_languages,
    save_language_model,
)
from reelmart.llm.main_text import extract_main_text
from reelmart.llm.near_duplicates import SIMILARITY_THRESHOLD, drop_near_duplicates
from reelmart.llm.packing import (
    MAX_SEQUENCE_LENGTH,
    EOS_TOKEN_ID,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from reelmart.llm.personal_data import mask_personal_data
from reelmart.llm.quality import drop_low_quality, plan_cascade
from reelmart.llm.secret_features import find_common_words
from reelmart.llm.secret_scan import (
    SecretForest,
    fit_secret_forest,
    redact_secrets,
    scan_secrets,
    fit_synthetic_forest,
)
from reelmart.llm.token_counts import count_tokens, load_vocabulary
from reelmart.runtime.session import build_session

Arguments = argparse.Namespace
# A step returns the DataFrame to write, or None if it has already written its own output.
Step = Callable[[DataFrame, Arguments], DataFrame | None]


def _extract_text(pages: DataFrame, args: Arguments) -> DataFrame:
    """Extract the main text from pages with page_id, url and html columns."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def _fit_languages(docs: DataFrame, args: Arguments) -> None:
    """Train a language identification model on documents with a lang label, and save it."""
    save_language_model(
        docs.sparkSession, fit_language_model(docs, args.sample_rows), args.output
    )


def _identify_languages(docs: DataFrame, args: Arguments) -> DataFrame:
    """Predict each document's language with a saved model."""
    return predict_languages(docs, load_language_model(docs.sparkSession, args.model))


def _filter_quality(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return drop_low_quality(docs, plan_cascade(docs))


def _deduplicate(docs: DataFrame, args: Arguments) -> DataFrame:
    """Drop exact and near duplicates, keeping one document per group."""
    return drop_near_duplicates(docs, args.threshold)


def _decontaminate(docs: DataFrame, args: Arguments) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, docs.sparkSession.read.parquet(args.benchmark))


def _mask_personal_data(docs: DataFrame, args: Arguments) -> DataFrame:
    """Mask PII (addresses and numbers) in all documents with a placeholder for its type."""
    return mask_personal_data(docs)


def _fit_forest(docs: DataFrame, args: Arguments) -> SecretForest:
    if args.reviewed is None:
        return fit_synthetic_forest(docs)
    return fit_secret_forest(
        docs.sparkSession.read.parquet(args.reviewed), find_common_words(docs)
    )


def _scan_secrets(docs: DataFrame, args: Arguments) -> DataFrame:
    """List every candidate secret, in plaintext, with its predicted label for review."""
    return scan_secrets(docs, _fit_forest(docs, args), args.path_column)


def _redact_secrets(docs: DataFrame, args: Arguments) -> DataFrame:
    """Redact the secrets in all documents."""
    return redact_secrets(docs, _fit_forest(docs, args), args.path_column)


def _count_tokens(docs: DataFrame, args: Arguments) -> DataFrame:
    """Count each document's words and subword tokens."""
    return count_tokens(docs, load_vocabulary(args.vocabulary))


def _pack(docs: DataFrame, args: Arguments) -> DataFrame:
    """Tokenize the documents and pack their token ids into training sequences."""
    pieces = split_into_pieces(docs, args.tokenizer, args.capacity, args.end_id)
    return assemble_sequences(pack_pieces(pieces, args.capacity))


def _format_chats(lines: DataFrame, args: Arguments) -> DataFrame:
    """Apply the chat template to JSON lines, keeping unrecognized lines in the unread column."""
    chats = normalize_turns(lines, keep=["value"], record="value")
    chats = chats.withColumn("unread", F.when(F.isnull("layout"), F.col("value")))
    return format_turns(chats, ["layout", "unread"], args.trained_roles)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m reelmart.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, step: Step, input_format: str = "parquet"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        subparser.add_argument(
            "input", help=f"a {input_format} file, or a folder of them"
        )
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(step=step, reads=input_format)
        return subparser

    add_command("extract", _extract_text)
    subparser = add_command("fit-languages", _fit_languages)
    subparser.add_argument("--sample-rows", type=int, default=SAMPLE_ROWS)
    subparser = add_command("identify-languages", _identify_languages)
    subparser.add_argument("--model", required=True, help="the output of fit-languages")
    add_command("filter-quality", _filter_quality)
    subparser = add_command("deduplicate", _deduplicate)
    subparser.add_argument("--threshold", type=float, default=SIMILARITY_THRESHOLD)
    subparser = add_command("decontaminate", _decontaminate)
    subparser.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    add_command("mask-personal-data", _mask_personal_data)
    for name, step in {
        "scan-secrets": _scan_secrets,
        "redact-secrets": _redact_secrets,
    }.items():
        subparser = add_command(name, step)
        subparser.add_argument(
            "--reviewed", help="corrected output of scan-secrets to learn from"
        )
        subparser.add_argument(
            "--path-column", help="the column with each document's file path"
        )
    subparser = add_command("count-tokens", _count_tokens)
    subparser.add_argument(
        "--vocabulary", required=True, help="a WordPiece or SentencePiece file"
    )
    subparser = add_command("pack", _pack)
    subparser.add_argument(
        "--tokenizer", required=True, help="a JSON file of tokenizers"
    )
    subparser.add_argument("--capacity", type=int, default=MAX_SEQUENCE_LENGTH)
    subparser.add_argument("--end-id", type=int, default=EOS_TOKEN_ID)
    subparser = add_command("format-chats", _format_chats, input_format="text")
    subparser.add_argument("--trained-roles", nargs="+", default=TRAINED_ROLES)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    input_df = build_session(args.master).read.load(args.input, args.reads)
    if (output_df := args.step(input_df, args)) is not None:
        output_df.write.parquet(args.output)
