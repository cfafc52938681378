"""Jobs that run each corpus operator on full stored tables with production settings.

Each job reports its operator's result per row. For operators that return cleaned text, the job
outputs digests instead, so that runs can be compared without storing another copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.llm.decontamination import find_contamination
from tallywick.llm.documents import in_fold, repartition_if_small
from tallywick.llm.language_model import LanguageModel
from tallywick.llm.mixing import plan_mixture, repeating_weights
from tallywick.llm.near_duplicates import group_near_duplicates
from tallywick.llm.quality import QualityClassifier
from tallywick.llm.sharding import assign_shards, record_bytes
from tallywick.llm.substring_dedup import remove_repeated_windows
from tallywick.llm.suffix_dedup import remove_earlier_strings
from tallywick.llm.url_filter import Rule, classify_urls, url_path
from tallywick.llm.vector_search import quantize, top_inner_products
from tallywick.operators.joins import lookup
from tallywick.sources.tables import read_table

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE_VOLUME = 1.5
SHARDS = 40
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def benchmark_contamination(
    spark: SparkSession, sf_dir: str, *, window: int = 10
) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark, window=window).select(
        "doc_id",
        "n_words",
        _total_length("hit_spans").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def nearest_embeddings(
    spark: SparkSession, sf_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Run an exact top-`k` inner product search over all embeddings.

    The queries are the embeddings whose id is a multiple of `query_every`. Components are quantized
    in steps of 1/1024, so scores are integers and ties are well defined.
    """
    vector = quantize(F.col("embedding"), 1024).alias("vector")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(
        vectors, vectors.where(F.col("vec_id") % query_every == 0), k
    )


def near_duplicate_groups(
    spark: SparkSession, sf_dir: str, *, percent: int = 85
) -> DataFrame:
    """Group near-duplicates by five-word shingle similarity and flag each group's first as kept."""
    documents = read_table(spark, sf_dir, "documents")
    groups = group_near_duplicates(documents, threshold=percent / 100)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_mixture(spark: SparkSession, sf_dir: str, *, seed: int = 0) -> DataFrame:
    """Compute how many words each document contributes to a weighted mixture of sources."""
    documents = read_table(spark, sf_dir, "documents")
    weights = repeating_weights(SOURCE_WEIGHTS)
    plan = plan_mixture(
        documents, weights, volume=MIXTURE_VOLUME, max_copies=2, seed=seed
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )


def document_shards(
    spark: SparkSession, sf_dir: str, *, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a position in a shard, balancing the shards by byte size.

    `law` names the balancing metric. Assignments are recomputed when the shard count changes, so
    `grown_shard` (the document's shard if one more were added) is always null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    columns = [
        "doc_id",
        record_bytes().alias("size"),
        checksum,
        F.lit("bytes").alias("law"),
    ]
    assigned = assign_shards(read_table(spark, sf_dir, "documents"), shards, *columns)
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its path template's labels.

    The last number in a page's path is used as its document id. A page is bad if that document is
    labelled toxic or low quality, and unlabelled if there is no matching label.
    """
    path_doc_id = F.regexp_extract(
        url_path(F.col("url")), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
    )
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", path_doc_id.try_cast("bigint").alias("doc_id")
    )
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    return classify_urls(lookup(pages, labels, ["doc_id"]), F.col("bad"), URL_RULES)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a suffix tree model, holding out one of seven folds from training."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(F.col("doc_id"), 2, folds=7)
    model = LanguageModel.train(documents.where(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_byte_strings(
    spark: SparkSession, sf_dir: str, *, length: int = 50
) -> DataFrame:
    """Report per-document statistics for removing substrings that occur in earlier documents."""
    documents = read_table(spark, sf_dir, "documents")
    return remove_earlier_strings(documents, length=length).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for quality, holding out one of five label folds from training."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    is_held_out = in_fold(F.col("doc_id"), 0, folds=5)
    classifier = QualityClassifier.train(documents, labels.where(~is_held_out))
    scored = repartition_if_small(documents.select("doc_id", "text")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        classifier.score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def repeated_word_windows(
    spark: SparkSession, sf_dir: str, *, window: int = 35
) -> DataFrame:
    """Report per-document statistics for removing all repeated word windows."""
    documents = read_table(spark, sf_dir, "documents")
    return remove_repeated_windows(documents, window=window).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def _total_length(spans_column: str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans_column, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
