"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Corpus = Mapping[int, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "words count row key size range place shard slot score label block_id copies weight component "
    "tile tiebreak taken_id unwanted_id host template a.b"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÀB àb İ K \u00a0 \x00 😀",
    "la " * 90,
)


def generate_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_overlapping_corpus(seed: int, documents: int) -> dict[int, str | None]:
    """Generate partially overlapping texts, plus duplicates and edge cases, with random IDs."""
    rng = random.Random(seed)
    shared_passages = [
        generate_text(rng.getrandbits(32), 60, 50).split() for _ in range(4)
    ]
    separators = [" "] * 30 + ["\n", "  ", " é "]
    texts = []
    for _ in range(documents):
        words = []
        for _ in range(rng.randrange(1, 4)):
            start = rng.randrange(20)
            words += rng.choice(shared_passages)[start : start + rng.randrange(60)]
            words += generate_text(rng.getrandbits(32), rng.randrange(30)).split()
        texts.append("".join(word + rng.choice(separators) for word in words))
    texts += [*texts[:3], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    ids = rng.sample(range(-50, 1000), len(texts))
    return dict(zip(ids, texts))


def make_documents_df(spark: SparkSession, rows: Corpus | Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text`, `source` and the `CONFLICTING_COLUMNS`."""
    pairs = list(rows.items() if isinstance(rows, Mapping) else rows)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table)).withColumn(
        "source", F.lit("web")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def with_duplicate_and_invalid_rows(corpus: Corpus) -> list[tuple]:
    """Add rows that operators must ignore: duplicates, a repeated ID with null text and a null ID."""
    first_id, first_text = next(iter(corpus.items()))
    return [
        *corpus.items(),
        *list(corpus.items())[:3],
        (first_id, None),
        (None, first_text),
    ]


def read_corpus(
    folder: str, table: str = "documents", id_column: str = "doc_id"
) -> Corpus:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(
        zip(arrow_table[id_column].to_pylist(), arrow_table["text"].to_pylist())
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the first column of `df`, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
