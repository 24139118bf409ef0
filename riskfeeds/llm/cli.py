"""Run a corpus operator on a Parquet table or WARC archives and write the output to a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.llm import chat, lm_scoring, packing, quality_rules, token_shards, warc
from riskfeeds.llm.decontamination import without_contaminated
from riskfeeds.llm.jaccard_join import drop_near_duplicates
from riskfeeds.llm.minhash import MinHash
from riskfeeds.llm.quality_classifier import drop_rejected
from riskfeeds.llm.suffix_dedup import remove_repeated_spans
from riskfeeds.llm.tables import without
from riskfeeds.session import build_session

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and write the DataFrame it returns, if any, as Parquet."""
    args = _build_parser().parse_args(arguments)
    result = args.command(build_session(args.master), args)
    if result is not None:
        result.write.parquet(args.destination)


def _filter_by_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep documents that pass the weighted quality rules."""
    docs = spark.read.parquet(args.source)
    return without(
        docs,
        quality_rules.apply_quality_rules(docs, min_quality=args.min_quality).where(
            "NOT kept"
        ),
    )


def _classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a classifier on the labels and keep documents predicted to be high quality and non-toxic."""
    docs = spark.read.parquet(args.source)
    labels = spark.read.parquet(args.labels)
    return drop_rejected(docs, labels, F.expr(args.host), F.expr(args.path))


def _dedupe_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(args.source), MinHash(args.threshold)
    )


def _dedupe_passages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove repeated passages from the documents, keeping the first occurrence."""
    return remove_repeated_spans(spark.read.parquet(args.source), args.min_bytes)


def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that contain too much benchmark text."""
    return without_contaminated(
        spark.read.parquet(args.source), spark.read.parquet(args.benchmark)
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score documents with a subword model fitted to the training documents."""
    model = lm_scoring.fit(
        spark.read.parquet(args.training),
        lm_scoring.PieceModel.from_sentencepiece(args.pieces),
    )
    return lm_scoring.score(spark.read.parquet(args.source), model)


def _format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconstruct chats from an event log and render them with loss masks."""
    return chat.format_chats(spark.read.parquet(args.source))


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack the documents' token ids into sequences using best-fit bin packing."""
    pieces = packing.split_into_pieces(
        spark.read.parquet(args.source), args.tokenizer, args.length, args.end_id
    )
    return packing.assemble_sequences(packing.pack_best_fit(pieces, args.length))


def _write_shards(spark: SparkSession, args: Namespace) -> None:
    """Write the documents as binary token shards in training order."""
    docs = spark.read.parquet(args.source)
    token_shards.write_shards(
        docs, args.destination, args.tokenizer, args.end_id, args.key, args.length
    )


def _write_warc(spark: SparkSession, args: Namespace) -> None:
    """Write pages to WARC archives."""
    warc.write_warc(spark.read.parquet(args.source), args.destination, args.captured_at)


def _read_warc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read records from WARC archives."""
    return warc.read_warc(spark, args.source, strict=not args.salvage)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="riskfeeds.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    tokenizer_options = ArgumentParser(add_help=False)
    tokenizer_options.add_argument(
        "--tokenizer", required=True, help="JSON file of the tokenizers library"
    )
    tokenizer_options.add_argument(
        "--end-id", required=True, type=int, help="id that follows each document"
    )
    tokenizer_options.add_argument(
        "--length", type=int, default=2048, help="tokens in a sequence"
    )

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("source")
        subparser.add_argument("destination")
        subparser.set_defaults(command=command)
        return subparser

    add_command("rules", _filter_by_rules).add_argument(
        "--min-quality", type=float, default=0.5
    )
    classify_parser = add_command("classify", _classify)
    classify_parser.add_argument(
        "--labels", required=True, help="table of doc_id, quality and toxic"
    )
    classify_parser.add_argument(
        "--host", default="''", help="SQL expression for a document's site"
    )
    classify_parser.add_argument(
        "--path", default="''", help="SQL expression for its section of that site"
    )
    add_command("near-copies", _dedupe_documents).add_argument(
        "--threshold", type=float, default=MinHash.threshold
    )
    add_command("repeats", _dedupe_passages).add_argument(
        "--min-bytes", type=int, default=100
    )
    add_command("decontaminate", _decontaminate).add_argument(
        "--benchmark", required=True, help="table of item_id and text"
    )
    score_parser = add_command("score", _score)
    score_parser.add_argument(
        "--training", required=True, help="table of the documents to learn from"
    )
    score_parser.add_argument(
        "--pieces", required=True, help="SentencePiece model file"
    )
    add_command("chats", _format_chats)
    add_command("pack", _pack, tokenizer_options)
    add_command("shards", _write_shards, tokenizer_options).add_argument(
        "--key", default="epoch-0", help="selects the order"
    )
    add_command("write-warc", _write_warc).add_argument(
        "--captured-at", required=True, type=datetime.fromisoformat
    )
    add_command("read-warc", _read_warc).add_argument(
        "--salvage", action="store_true", help="read up to any damage"
    )
    return parser
