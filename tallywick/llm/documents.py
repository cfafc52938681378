"""Document preprocessing helpers and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.operators.ranking import latest_per_key
from tallywick.session import session_settings
from tallywick.sizing import repartition_small_input
from tallywick.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Word-level text processing costs far more per byte than a relational scan.
_TEXT_BYTES_PER_CORE = 4 * 2**20


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Return one row per id, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest `content_column`
    value is kept. If the ids are already unique, this costs one pass over the id column and the
    full rows are not shuffled.
    """
    valid_df = df.where(F.col(id_column).isNotNull())
    if valid_df.groupBy(id_column).count().where(F.col("count") > 1).isEmpty():
        return valid_df
    nested_df = valid_df.select(id_column, content_column, F.struct("*").alias("row"))
    with_tiebreak = nested_df.withColumn("tiebreak", F.xxhash64(F.to_json("row")))
    return latest_per_key(
        with_tiebreak, [id_column], [content_column, "tiebreak"]
    ).select("row.*")


def document_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicate by id and replace null texts with empty strings."""
    texts = deduplicate_by_id(documents.select(F.col("doc_id").cast("bigint"), "text"))
    return repartition_if_small(texts.fillna({"text": ""}))


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to give each core a task."""
    return repartition_small_input(documents, bytes_per_core=_TEXT_BYTES_PER_CORE)


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate `documents` by id and drop those whose `doc_id` is in `excluded`."""
    excluded_ids = excluded.select(F.col("doc_id").alias("unwanted_id"))
    deduplicated = deduplicate_by_id(documents)
    return deduplicated.join(
        excluded_ids, deduplicated["doc_id"] == excluded_ids["unwanted_id"], "left_anti"
    )


def materialize_in_small_batches(
    df: DataFrame, batch_bytes: int, scratch_dir: str | None = None
) -> DataFrame:
    """Materialize `df`, limiting Arrow batches sent to Python workers to about `batch_bytes`."""
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)}
    with session_settings(df.sparkSession, arrow_conf):
        return materialize(df, scratch_dir)


def count_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of `pattern` in `text`, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("bigint")


def in_fold(doc_id: Column, fold: int, folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `folds` stable folds; false for null ids."""
    return (F.crc32(doc_id.cast("string")) % folds).eqNullSafe(fold)
