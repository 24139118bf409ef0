"""Turn raw documents into packed training sequences: classify, deduplicate twice, decontaminate and pack.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where the directory ``TABLES`` holds the Parquet tables
``documents``, ``labels`` and ``benchmark``. Every stage except the last returns documents, and each result is
materialized to the shared directory before the next stage reads it.

Every stage drops rows without an id, deduplicates by id keeping the maximum text, and returns an empty result for
empty input. Texts are not truncated. Other columns pass through the first four stages, including null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.llm.decontamination import without_contaminated
from riskfeeds.llm.jaccard_join import drop_near_duplicates
from riskfeeds.llm.plans import document_site, packing_layout, table
from riskfeeds.llm.quality_classifier import drop_rejected
from riskfeeds.llm.suffix_dedup import remove_repeated_spans
from riskfeeds.llm.tables import materialize_to_parquet
from riskfeeds.session import build_session
from riskfeeds.sources.scratch import release


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic. Null text is treated as empty."""
    return drop_rejected(docs, table(spark, sf_dir, "labels"), *document_site())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per cluster of exact and near duplicates. Null and wordless texts form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each span of 100 bytes or more, and recompute ``n_chars``.

    No documents are dropped: null text stays null, and fully duplicated text becomes empty.
    """
    deduped = remove_repeated_spans(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and wordless texts are kept."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences with best-fit bin packing. Null text yields only the EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return each chunk's position in its sequence."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
