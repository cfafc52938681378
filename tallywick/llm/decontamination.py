"""Detect benchmark contamination in a training corpus by winnowing, using only DataFrame functions.

A *window* is a sequence of words from a benchmark item that must not occur in training text. Its
*fingerprint* is the minimum hash of its n-grams. Adjacent windows usually share the same minimum,
so a text has few fingerprints. A fingerprint depends only on the window's words, so two texts that
share a window always share a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Each fingerprint match is expanded to its surrounding windows, which are compared word for word.
Hash collisions therefore affect performance but not correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.text import ascii_lower
from tallywick.llm.documents import count_words, document_texts, exclude_documents
from tallywick.operators.joins import lookup
from tallywick.sources.scratch import materialize, temporary_folder

# Matches runs of ASCII letters, digits and non-ASCII characters. Delimiters are listed individually
# because Java's lookup table for single characters is several times faster than range checks.
_WORD_PATTERN = "[^{}]+".format(
    "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)
_HOT_KEY_SAMPLE_FRACTION = 0.01


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 4
) -> DataFrame:
    """Return the word spans in each document that match a `benchmark` item.

    `benchmark` has columns `item_id` and `text`. Matching ignores ASCII punctuation and ASCII case.
    Every sequence of `window` consecutive words in an item is searched for; shorter items must
    match in full. `gram` is the n-gram size and only affects performance.

    The result has `doc_id`, `n_words`, `hit_spans` (maximal runs of matched words, as zero-based
    `start` and exclusive `end`) and sorted `item_ids`. Null and empty texts have no words and never
    match. Duplicate items and item ids are allowed. Items with a null id contribute to `hit_spans`
    but not to `item_ids`. Documents are deduplicated with `deduplicate_by_id`, and columns other
    than `doc_id` and `text` are ignored.
    """
    texts = document_texts(documents)
    hits = _hits_per_document(texts, benchmark, window, gram)
    word_counts = texts.select(
        "doc_id", count_words(F.col("text"), _WORD_PATTERN).alias("n_words")
    )
    return word_counts.join(hits, "doc_id", "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 4
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, preserving all columns."""
    hits = _hits_per_document(document_texts(documents), benchmark, window, gram)
    return exclude_documents(documents, hits)


def winnow(df: DataFrame, lengths: Sequence[int], gram: int) -> DataFrame:
    """Explode the `words` array into one row per fingerprint, for each window size in `lengths`.

    Each row has the window `length`, the `fingerprint`, the `start` of the first window that
    selected the n-gram, and a `context` array covering all windows that could have selected it.
    """
    grams, length, start, min_hash = map(
        F.col, ("grams", "length", "start", "fingerprint")
    )
    gram_size = F.least(length, F.lit(gram))
    n_grams = length - gram_size + 1
    hashes_by_size = (
        F.when(gram_size == n, _gram_hashes(n))
        for n in {min(gram, size) for size in lengths}
    )
    last_start = F.size("words") - length
    # A window selects its minimum hash, taking the rightmost on ties. The selection is new if that
    # hash just entered the window or a smaller one just left it.
    is_new = (
        (start == 0)
        | (grams[start + n_grams - 1] == min_hash)
        | (F.get(grams, start - 1) < min_hash)
    )
    return (
        df.withColumn("length", F.explode(F.lit(list(lengths))))
        .withColumn("grams", F.coalesce(*hashes_by_size))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("fingerprint", F.array_min(F.slice(grams, start + 1, n_grams)))
        .where(is_new)
        .withColumn("context", F.slice("words", start + 1, length + n_grams - 1))
        .drop("words", "grams")
    )


def _hits_per_document(
    texts: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    if min(window, gram) < 1:
        raise ValueError("A window and a gram need at least one word")
    with temporary_folder(texts.sparkSession, "winnowing") as scratch_dir:
        windows = materialize(_item_windows(benchmark, window), scratch_dir)
        lengths = [
            length for (length,) in windows.select(F.size("words")).distinct().collect()
        ]
        lengths = sorted(lengths) or [window]

        def compute_fingerprints(documents: DataFrame) -> DataFrame:
            return winnow(documents.select("doc_id", _tokenize()), lengths, gram)

        benchmark_fingerprints = (
            winnow(
                windows.select("words", F.size("words").alias("own_length")),
                lengths,
                gram,
            )
            .where(F.col("length") == F.col("own_length"))
            .select("length", "fingerprint")
        )
        sampled_texts = texts.sample(fraction=_HOT_KEY_SAMPLE_FRACTION, seed=0)
        hits = lookup(
            compute_fingerprints(texts),
            materialize(benchmark_fingerprints.distinct(), scratch_dir),
            ["length", "fingerprint"],
            "left_semi",
            distributed_like=compute_fingerprints(sampled_texts),
        )
        passages = windows.select(
            "item_id", F.array_join("words", " ").alias("passage")
        )
        matches = lookup(
            _expand_hits_to_windows(materialize(hits, scratch_dir)),
            passages,
            ["passage"],
            "inner",
        )
        return materialize(_merge_matches(matches))


def _tokenize() -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    return (
        benchmark.select("item_id", _tokenize())
        .where(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice("words", F.col("start"), window).alias("words"))
        .distinct()
    )


def _gram_hashes(gram_size: int) -> Column:
    """Hash every n-gram of `gram_size` words in the `words` column."""
    words = F.col("words")
    placeholders = F.array_repeat(F.lit(0), F.size(words) - gram_size + 1)
    return F.transform(
        placeholders, lambda _, i: F.xxhash64(*(words[i + j] for j in range(gram_size)))
    )


def _expand_hits_to_windows(hits: DataFrame) -> DataFrame:
    """Return one row per window in each hit's context, with its `passage`, `start` and `end`."""
    shift, length = F.col("shift"), F.col("length")
    shifts = F.sequence(F.lit(0), F.size("context") - length)
    return hits.withColumn("shift", F.explode(shifts)).select(
        "doc_id",
        (F.col("start") + shift).alias("start"),
        (F.col("start") + shift + length).alias("end"),
        F.array_join(F.slice("context", shift + 1, length), " ").alias("passage"),
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Collect item ids and merge matched windows into spans per document. Both fit in one row."""
    windows = F.collect_set(F.struct("start", "end"))
    positions = F.flatten(
        F.transform(windows, lambda span: F.sequence(span.start, span.end - 1))
    )
    hit_positions = F.col("hit")
    first_positions = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i - 1).eqNullSafe(pos - 1)
    )
    last_positions = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        first_positions,
        last_positions,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return (
        matches.groupBy("doc_id")
        .agg(
            F.sort_array(F.array_distinct(positions)).alias("hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .select("doc_id", spans.alias("hit_spans"), "item_ids")
    )
