"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Corpus = dict[int, str | None]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "count",
    "class_id",
    "kept",
    "spans",
    "words",
    "place",
    "length",
    "size",
    "quality",
    "a.b",
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words, up to three sentences per line."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es or nt ea ti st ou ly".split()
    stop_words = "the of and to a in is that it for with".split()
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def create_corpus_df(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with rows in random order across several partitions."""
    rows = random.Random(0).sample(list(corpus.items()), len(corpus))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def load_sample_corpus(samples_dir: str) -> Corpus:
    """Load the documents from the smallest sample dataset."""
    table = pq.read_table(f"{samples_dir}/sf0.001/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


EDGE_CASE_CORPUS: Corpus = {
    -5: generate_prose(1, 80),
    0: None,
    1: "",
    2: " \n\t ",
    3: "one",
    4: generate_prose(1, 80),
    5: generate_prose(2, 40_000),
    6: "Éé 漢字 🙂\x00 x " * 60,
    7: "x" * 5_000,
    2**40: generate_prose(3, 120),
}


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    """Return :data:`EDGE_CASE_CORPUS` plus a duplicate row, lower-sorting texts for one ID, a null ID and conflicting columns."""
    rows = [
        *EDGE_CASE_CORPUS.items(),
        (4, EDGE_CASE_CORPUS[4]),
        (3, "another"),
        (3, None),
        (None, generate_prose(3, 120)),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def index_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``id_col``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
