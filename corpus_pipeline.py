"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
`labels` and `benchmark` tables. All stages but the last return their input columns unchanged,
regardless of names or values. Every stage processes texts without truncation and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywick.llm.decontamination import drop_contaminated
from tallywick.llm.jobs import MIN_QUALITY, MIXTURE_VOLUME, SHARDS, SOURCE_WEIGHTS
from tallywick.llm.mixing import plan_mixture, repeating_weights, apply_mixture
from tallywick.llm.near_duplicates import group_near_duplicates, keep_first_per_group
from tallywick.llm.quality import QualityClassifier
from tallywick.llm.sharding import assign_shards
from tallywick.sources.scratch import materialize, temporary_folder
from tallywick.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop low-scoring documents.

    Scores depend only on the text, with null treated as empty. The threshold is inclusive. If there
    are no labels, all rows are kept.
    """
    classifier = QualityClassifier.train(docs, read_table(spark, sf_dir, "labels"))
    return classifier.keep_good(docs, MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles are at least 80% similar.

    Keeps the smallest id in each group. Null and blank texts are not grouped and are all kept. Rows
    with a null id are dropped; for duplicate ids, only the row with the maximum text is considered.
    """
    return keep_first_per_group(docs, group_near_duplicates(docs, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Null and empty texts are kept. Rows with a null id are dropped; for duplicate ids, only the row
    with the maximum text is considered.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights.

    A document sampled twice produces two identical rows. The null source is assigned its weight
    last. Rows with no words or a null id are dropped; for duplicate ids, only the row with the
    maximum text is considered.
    """
    plan = plan_mixture(docs, repeating_weights(SOURCE_WEIGHTS), volume=MIXTURE_VOLUME)
    return apply_mixture(docs, plan)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, balancing shards by size in bytes.

    Every row gets its own slot, including duplicates and rows with nulls. Existing `shard` and
    `slot` columns are overwritten.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with temporary_folder(spark, "pipeline") as temp_dir:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(last_stage(spark, docs, sf_dir))
