"""Shared corpus and tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from riskfeeds.llm.plans import BYTE_BPE
from riskfeeds.llm.tokens import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_CORPUS,
    create_corpus_df,
    create_edge_case_df,
    load_sample_corpus,
)


@pytest.fixture(params=["sample", "odd", "empty"])
def any_corpus(request, spark, samples):
    """Return a documents DataFrame and the texts the operators should read from it, keyed by ID."""
    if request.param == "odd":
        return create_edge_case_df(spark), {
            doc_id: text or "" for doc_id, text in EDGE_CASE_CORPUS.items()
        }
    corpus = load_sample_corpus(samples) if request.param == "sample" else {}
    return create_corpus_df(spark, corpus), corpus


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_path(BYTE_BPE)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a function that encodes text to reference token IDs using the ``tokenizers`` library directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
