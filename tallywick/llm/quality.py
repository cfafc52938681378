"""A quality classifier that learns to weight passages from document-level labels.

Spark extracts passage features from a bounded sample of labelled documents, and a small attention
network is trained on them. Each task then uses it to score full documents without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.llm.arrays import Texts, lengths_to_offsets, text_chunks
from tallywick.llm.attention import AttentionNetwork
from tallywick.llm.documents import deduplicate_by_id, repartition_if_small
from tallywick.llm.passages import FEATURE_COUNT, Bags
from tallywick.sources.scratch import materialize, temporary_folder

_EXAMPLE_SCHEMA = "doc_id bigint, label double, passages bigint, features array<float>"
# Scores are rounded because floating-point error in a matrix product varies with the batch.
_SCORE_DECIMALS = 9


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents from 0 to 1 using only their text. Null text is scored as empty text."""

    network: AttentionNetwork
    passage_words: int

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_documents: int = 8_000,
        max_passages: int = 64_000,
        passage_words: int = 64,
        steps: int = 600,
        seed: int = 0,
    ) -> Self:
        """Train on the `documents` with a `quality` of 0 or 1 in `labels`, joined on `doc_id`.

        Training uses at most `max_documents` full documents, sampled by id hash, with at most
        `max_passages` passages in total. At 750 bytes per passage, this bounds the data collected
        to the driver. Null labels are ignored, and multiple labels for a document are averaged.
        Documents are deduplicated with `deduplicate_by_id`. With no labels, every text scores 0.5.
        """
        texts = deduplicate_by_id(
            documents.select(F.col("doc_id").cast("bigint"), "text")
        )
        random_key = F.xxhash64("doc_id", F.lit(seed))
        sampled_labels = (
            labels.where(F.col("quality").isin(0, 1))
            .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
            .agg(F.avg("quality").alias("label"))
            .join(texts, "doc_id", "left_semi")
            .orderBy(random_key)
            .limit(max_documents)
        )

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _extract_features(chunk, passage_words)
                for chunk in text_chunks(batches)
            )

        with temporary_folder(documents.sparkSession, "quality") as temp_dir:
            labelled = repartition_if_small(texts).join(
                F.broadcast(sampled_labels), "doc_id"
            )
            examples = materialize(
                labelled.mapInArrow(featurize, _EXAMPLE_SCHEMA), temp_dir
            )
            training_examples = examples.join(
                F.broadcast(_select_within_budget(examples, random_key, max_passages)),
                "doc_id",
                "left_semi",
            )
            sample = training_examples.toArrow().sort_by("doc_id")
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, FEATURE_COUNT)
        )
        bags = Bags(features, sample["passages"].to_numpy())
        network = AttentionNetwork.fit(bags, sample["label"].to_numpy(), steps, seed)
        return cls(network, passage_words)

    def score(self, text: Column) -> Column:
        """Return the predicted probability that the full text has quality 1."""
        # Capture only these fields in the UDF closure to avoid serializing the training code.
        network = self.network
        passage_words = self.passage_words

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            chunks = text_chunks([pa.record_batch({"text": texts})])
            bag_batches = (
                Bags.of(Texts.of(chunk["text"]), passage_words) for chunk in chunks
            )
            scores = [network.apply(bags).scores for bags in bag_batches]
            return pa.array(np.concatenate([[], *scores]).round(_SCORE_DECIMALS))

        return quality_score(text)

    def keep_good(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows scoring at least `min_score`, without dropping duplicates or null ids."""
        return documents.where(self.score(F.col("text")) >= min_score)


def _extract_features(chunk: pa.RecordBatch, passage_words: int) -> pa.RecordBatch:
    bags = Bags.of(Texts.of(chunk["text"]), passage_words)
    offsets = lengths_to_offsets(bags.sizes * FEATURE_COUNT).astype(np.int32)
    values = bags.features.astype(np.float32).reshape(-1)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "passages": bags.sizes,
            "features": pa.ListArray.from_arrays(offsets, values),
        }
    )


def _select_within_budget(
    examples: DataFrame, sort_key: Column, max_passages: int
) -> DataFrame:
    """Return the first ids of the (small) sample whose passages total at most `max_passages`."""
    return (
        examples.where(F.col("passages") <= max_passages)
        .select(
            "doc_id", F.sum("passages").over(Window.orderBy(sort_key)).alias("passages")
        )
        .where(F.col("passages") <= max_passages)
    )
