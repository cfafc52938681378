import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywick.llm.mixing import (
    named_weights,
    apply_pivotal_step,
    plan_mixture,
    repeating_weights,
    apply_mixture,
)
from tallywick.session import session_settings
from tests.llm.corpora import make_documents_df, collect_by_id, with_conflicting_columns


def make_sized_documents_df(spark, rows):
    sizes_df = spark.createDataFrame(rows, "doc_id long, source string, n int")
    return with_conflicting_columns(
        sizes_df.withColumn("text", F.repeat(F.lit("word\n"), "n"))
    )


@pytest.mark.usefixtures("either_scale")
def test_redistributes_excess_until_targets_are_within_caps(spark):
    rows = [(1, "B", 10), (2, "a", 40), (3, "é", 150), (4, None, 0), (5, None, None)]
    ignored_rows = [(1, "B", 10), (2, "a", 3), (None, "a", 500)]
    documents_df = make_sized_documents_df(spark, rows + ignored_rows)
    plan_df = plan_mixture(documents_df, repeating_weights([5, 2, 1]), volume=1.5)
    assert collect_by_id(plan_df, "size", "source_size", "target", "copies") == {
        1: (10, 10, 20.0, 2),
        2: (40, 40, 80.0, 2),
        3: (150, 150, 200.0, 1),
        4: (0, 0, 0.0, 0),
        5: (0, 0, 0.0, 0),
    }
    sampled_df = apply_mixture(documents_df, plan_df)
    assert sampled_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == {1: 2, 2: 2, 3: 1}


def test_source_totals_are_within_half_a_document_of_target_for_any_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["cold", None]
    rows = [(n, rng.choice(sources), rng.randint(1, 40)) for n in range(5000)]
    documents_df = make_sized_documents_df(spark, [*rows, (-1, "unwanted", 30_000)])
    weights = named_weights({"hot": 5, "cold": 1, None: 2})
    plan_df = plan_mixture(documents_df, weights, volume=0.5)
    target_error = F.sum(F.col("size") * F.col("copies")) - F.max("target")
    errors = collect_by_id(
        plan_df.groupBy("source").agg(target_error.alias("missed")), "missed"
    )
    assert len(errors) == 4 and all(abs(error) <= 20 for (error,) in errors.values())

    copies = collect_by_id(plan_df, "copies")
    assert copies[-1] == (0,) and set(copies.values()) == {(0,), (1,), (2,)}
    conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with session_settings(spark, conf):
        repartitioned_plan_df = plan_mixture(
            documents_df.repartition(5), weights, volume=0.5
        )
        assert collect_by_id(repartitioned_plan_df, "copies") == copies
    assert (
        collect_by_id(plan_mixture(documents_df, weights, volume=0.5, seed=1), "copies")
        != copies
    )


def test_pivotal_step_resolves_one_unit_and_preserves_size_and_expectations():
    draws = (np.arange(10_000) + 0.5) / 10_000
    probs = np.tile([0.3, 0.6], (len(draws), 1))
    sizes = np.tile([50, 20], (len(draws), 1))
    updated_probs = apply_pivotal_step(probs, sizes, draws)
    assert np.isin(updated_probs, (0, 1)).any(axis=1).all()
    assert (updated_probs * sizes).sum(axis=1) == pytest.approx(27)
    assert updated_probs.mean(axis=0) == pytest.approx([0.3, 0.6], abs=1e-3)


def test_handles_empty_input(spark):
    assert plan_mixture(make_documents_df(spark, {}), repeating_weights([1])).isEmpty()
