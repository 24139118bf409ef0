"""Predefined pipelines that run the corpus operators on a directory of Parquet tables with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``). Results are audit
tables, with counts and digests in place of the operators' texts and ids. Vocabularies are loaded from
``TOKENIZER_DIR``.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.llm import lm_scoring, packing, quality_rules, token_shards, warc
from riskfeeds.llm.decontamination import find_contamination
from riskfeeds.llm.jaccard_join import jaccard_join
from riskfeeds.llm.quality_classifier import classify
from riskfeeds.llm.suffix_dedup import find_repeated_spans
from riskfeeds.llm.tokens import vocabulary_path
from riskfeeds.sources.scratch import new_scratch_path

BYTE_BPE = "byte_bpe_50k.json"
END_OF_TEXT = 50256
SUBWORDS = "piece_bpe_32k.model"
PACKED_LENGTH = 1024
PACKED_END_ID = 2


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def document_site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as the host and path columns for documents without a URL."""
    return F.col("source"), F.col("lang")


def near_duplicate_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a word 5-gram Jaccard threshold of 0.8."""
    return jaccard_join(table(spark, input_dir, "documents"))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining text."""
    return find_repeated_spans(table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rule_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the weighted vote of the quality rules."""
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_rules.apply_quality_rules(
        table(spark, input_dir, "documents")
    ).select(*leading_cols, "base_failed", "kept", "quality")


def training_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the documents as token shards in training order, then read them back and return one row per slot."""
    output_dir = new_scratch_path(spark, "shards")
    token_shards.write_shards(
        table(spark, input_dir, "documents"),
        output_dir,
        vocabulary_path(BYTE_BPE),
        END_OF_TEXT,
    )
    return (
        token_shards.read_shards(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the pages to WARC archives, with duplicate payloads as revisit records, then read and index them."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_warc(
        table(spark, input_dir, "pages"), output_dir, datetime.now(timezone.utc)
    )
    return warc.build_page_index(warc.read_warc(spark, output_dir))


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the best-fit packing layout of the ``documents`` table."""
    return packing_layout(table(spark, input_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and the CRC-32 of its token ids."""
    pieces_df = packing.split_into_pieces(
        docs, vocabulary_path(BYTE_BPE), PACKED_LENGTH, PACKED_END_ID
    )
    return packing.pack_best_fit(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), PACKED_LENGTH
    )


def classifier_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality given its text and site, its toxicity, and whether it is kept."""
    return classify(
        table(spark, input_dir, "documents"),
        table(spark, input_dir, "labels"),
        *document_site(),
    )


def likelihood_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on a 6/7 split of the corpus."""
    docs = table(spark, input_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = lm_scoring.fit(
        docs.where(~is_held_out),
        lm_scoring.PieceModel.from_sentencepiece(vocabulary_path(SUBWORDS)),
    )
    scores_df = lm_scoring.score(docs, model)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.drop("doc_id").columns
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the ids of the matching items."""
    contamination_df = find_contamination(
        table(spark, input_dir, "documents"), table(spark, input_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


# DuckDB SQL reference implementation of benchmark_overlap, written for clarity rather than scale.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
