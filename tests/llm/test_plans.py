"""Tests for the predefined plans and the corpus pipeline, run against directories of Parquet tables."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskfeeds.llm import plans
from riskfeeds.llm.tables import materialize_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_CORPUS,
    index_by_id,
    replace_random_words,
    create_edge_case_df,
    generate_prose,
    load_sample_corpus,
)
from tests.llm.test_suffix_dedup import brute_force_deduplicate
from tests.support.compare import assert_same_rows


def build_stage_outputs(spark, docs_df, tables_dir):
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialize_to_parquet(
                stage(
                    spark, stage_outputs[-1] if stage_outputs else docs_df, tables_dir
                )
            )
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
    return stage_outputs


def test_benchmark_overlap_matches_reference_sql(spark, samples):
    tables_dir = f"{samples}/sf0.001"
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(plans.BENCHMARK_OVERLAP_SQL))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(plans.benchmark_overlap(spark, tables_dir).toArrow(), expected)


def test_repeated_passages_hashes_deduplicated_text(spark, samples):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in brute_force_deduplicate(
            load_sample_corpus(samples)
        ).items()
    ]
    assert_same_rows(plans.repeated_passages(spark, f"{samples}/sf0.001"), expected)


def test_likelihood_scores_exclude_held_out_documents_from_training(spark, samples):
    rows = plans.likelihood_scores(spark, f"{samples}/sf0.001").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }


def test_each_stage_removes_its_injected_defects(spark, samples, plain_ids):
    tables_dir = f"{samples}/sf0.01"
    benchmark_text = max(
        pq.read_table(f"{tables_dir}/benchmark.parquet")["text"].to_pylist(), key=len
    )
    clean_text = generate_prose(1, 400)
    # Synthetic cases: clean, low quality, toxic, near-duplicate, repeated passage and benchmark contamination.
    injected_docs = {
        -9: clean_text,
        -8: generate_prose(2, 300).upper().replace(" ", "!! "),
        -7: f"{generate_prose(3, 100)} idiot moron clown worthless {generate_prose(4, 100)}",
        -6: replace_random_words(clean_text, 1, 2),
        -5: f"{generate_prose(5, 200)}#{clean_text[:500]}#",
        -4: f"{generate_prose(6, 200)} {benchmark_text}",
    }
    sample_df = plans.table(spark, tables_dir, "documents")
    injected_df = spark.createDataFrame(
        [
            (doc_id, text, "en", "src1", len(text))
            for doc_id, text in injected_docs.items()
        ],
        sample_df.schema,
    )
    *filtered_dfs, layout_df = build_stage_outputs(
        spark, sample_df.union(injected_df), tables_dir
    )
    docs_by_stage = [index_by_id(df) for df in filtered_dfs]
    retained_ids = [
        sorted(stage_docs.keys() & injected_docs.keys()) for stage_docs in docs_by_stage
    ]
    assert retained_ids == [[-9, -6, -5, -4], [-9, -5, -4], [-9, -5, -4], [-9, -5]]
    assert (
        docs_by_stage[-1][-9].text == clean_text
        and docs_by_stage[-1][-5].text == f"{generate_prose(5, 200)}##"
    )
    assert all(row.n_chars == len(row.text) for row in docs_by_stage[-1].values())

    segments = layout_df.collect()
    token_ids = {
        doc_id: np.array(plain_ids(row.text) + [2], "<u4")
        for doc_id, row in docs_by_stage[-1].items()
    }
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    assert all(
        segment.ids_crc32
        == zlib.crc32(token_ids[segment.doc_id][segment.start :][: segment.length])
        for segment in segments
    )


@pytest.mark.parametrize("has_rows", [True, False], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, has_rows):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(1, "one")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    column_types = {"lang": "string", "source": "string", "n_chars": "long"}
    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in column_types.items()
    }
    docs_df = (
        create_edge_case_df(spark).withColumns(null_columns).where(F.lit(has_rows))
    )
    layout_df = build_stage_outputs(spark, docs_df, str(tmp_path))[-1]
    assert {row.doc_id for row in layout_df.collect()} == (
        EDGE_CASE_CORPUS.keys() - {1, 2, 3, 4} if has_rows else set()
    )
