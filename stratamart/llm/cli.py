"""Command-line interface for the corpus operators. Each command reads a Parquet table and writes to a new folder."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.llm import chat
from stratamart.llm.decontamination import WINDOW_WORDS, find_contamination
from stratamart.llm.near_duplicates import cluster_near_duplicates
from stratamart.llm.packing import SequenceLimits, pack_examples
from stratamart.llm.quality import evaluate_quality
from stratamart.llm.secret_scan import redact, scan_secrets, train_baseline_model
from stratamart.llm.sharding import assign_shards, write_shards
from stratamart.llm.storage import LARGE_ROW_WRITE_OPTIONS
from stratamart.llm.token_files import write_token_files
from stratamart.llm.url_filter import classify_urls
from stratamart.llm.warc_writer import write_archives
from stratamart.session import build_session
from stratamart.sources import files


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, failing fast if the output folder already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or build_session(args.master)
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists")
    _run_command(spark.read.parquet(args.table), args)


def _run_command(df: DataFrame, args: argparse.Namespace) -> None:
    read_parquet = df.sparkSession.read.parquet

    def write_output(result: DataFrame) -> None:
        result.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(args.output)

    match args.command:
        case "quality":
            write_output(evaluate_quality(df))
        case "duplicates":
            write_output(
                cluster_near_duplicates(df, args.shingle_words, args.min_percent)
            )
        case "contamination":
            write_output(
                find_contamination(
                    df, read_parquet(args.benchmark), args.window, args.slop
                )
            )
        case "redact":
            write_output(redact(df, scan_secrets(df, train_baseline_model(df))))
        case "urls":
            write_output(classify_urls(df, read_parquet(args.rules)))
        case "chat":
            write_output(chat.render(df))
        case "pack":
            limits = SequenceLimits(
                args.tokens, args.segments, args.loss_tokens or args.tokens
            )
            write_output(
                pack_examples(
                    df, args.end_id, limits, args.prompt_column, args.tokenizer
                )
            )
        case "tokenize":
            write_token_files(df, args.output, args.end_id, args.tokenizer)
        case "shard":
            sort_keys = ["doc_id", F.xxhash64("text")]
            write_shards(
                assign_shards(df, sort_keys, args.shards, args.seed), args.output
            )
        case "archive":
            write_archives(df, args.output, datetime.now(UTC))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m stratamart.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, table_metavar: str, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "table", metavar=table_metavar, help="a Parquet file or folder"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.add_argument(
            "--master",
            help="Spark master, unless spark-submit or Spark's defaults name one",
        )
        return subparser

    add_command(
        "quality",
        "documents",
        "judge documents by what is usual for their language and source",
    )
    add_command("redact", "documents", "copy documents with their secrets masked")
    add_command(
        "chat",
        "conversations",
        "format conversations and check the order of their turns",
    )
    add_command("archive", "pages", "write pages as WARC archives")

    duplicates = add_command(
        "duplicates", "documents", "give each document its class of near duplicates"
    )
    duplicates.add_argument("--shingle-words", type=int, default=5)
    duplicates.add_argument(
        "--min-percent", type=int, default=80, help="least Jaccard similarity of a link"
    )

    contamination = add_command(
        "contamination",
        "documents",
        "count the words that lie in passages of a benchmark",
    )
    contamination.add_argument(
        "--benchmark", required=True, help="Parquet table of item_id and text"
    )
    contamination.add_argument(
        "--window", type=int, default=WINDOW_WORDS, help="words in a passage"
    )
    contamination.add_argument(
        "--slop", type=int, default=0, help="other words that may stand among them"
    )

    urls = add_command(
        "urls", "pages", "allow or block pages by rules and by the links of their hosts"
    )
    urls.add_argument(
        "--rules", required=True, help="Parquet table of verdict, host and path"
    )

    shard = add_command(
        "shard", "documents", "shuffle documents into shards with equal numbers of rows"
    )
    shard.add_argument("--shards", type=int, required=True)
    shard.add_argument("--seed", type=int, default=0)

    pack = add_command("pack", "examples", "pack examples into training sequences")
    pack.add_argument(
        "--tokens",
        type=int,
        default=SequenceLimits.tokens,
        help="most tokens in a sequence",
    )
    pack.add_argument(
        "--segments",
        type=int,
        default=SequenceLimits.segments,
        help="most examples in a sequence",
    )
    pack.add_argument(
        "--loss-tokens",
        type=int,
        help="most loss-bearing tokens in a sequence; default: all",
    )
    pack.add_argument("--prompt-column", help="text that goes first and bears no loss")

    for subparser in (
        pack,
        add_command("tokenize", "documents", "write documents as binary token files"),
    ):
        subparser.add_argument(
            "--end-id", type=int, required=True, help="appended to each text"
        )
        subparser.add_argument(
            "--tokenizer", help="tokenizer file; default: the one in TOKENIZER_DIR"
        )
    return parser
