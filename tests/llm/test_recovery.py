"""Test that results are unchanged when Spark recomputes lost shuffle output."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from time import monotonic

import pytest
from pyspark.sql import SparkSession

from tallywick.llm.mixing import named_weights, plan_mixture
from tallywick.llm.near_duplicates import group_near_duplicates
from tallywick.llm.sharding import assign_shards
from tallywick.llm.substring_dedup import remove_repeated_windows
from tallywick.llm.suffix_dedup import remove_earlier_strings
from tests.llm.corpora import make_documents_df, generate_overlapping_corpus

RECOVERY_TIMEOUT_SECONDS = 180
# These operators use randomness or split input into blocks, so retries could be nondeterministic.
OPERATORS = {
    "mixing": lambda df: plan_mixture(df, named_weights({"web": 1}), volume=1.5),
    "sharding": lambda df: assign_shards(df, 3, "doc_id"),
    "near_duplicates": group_near_duplicates,
    "word_windows": remove_repeated_windows,
    "byte_strings": remove_earlier_strings,
}


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate losing the worker that holds all shuffle files whenever a new shuffle completes.

    Yields a live set of the IDs of shuffles recomputed so far.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    scheduler = spark._jsc.sc().dagScheduler()
    host = spark_env.blockManager().blockManagerId().host()
    previously_completed = set()
    lost = set()
    recomputed = set()
    stop = Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    def is_complete(shuffle_id: int) -> bool:
        missing = tracker.findMissingPartitions(shuffle_id)
        return missing.isDefined() and missing.get().isEmpty()

    def inject_worker_failures(preexisting_ids: set[int]) -> None:
        deadline = monotonic() + RECOVERY_TIMEOUT_SECONDS
        while not stop.wait(0.002):
            complete = set(
                filter(is_complete, get_shuffle_ids() - preexisting_ids - recomputed)
            )
            recomputed.update(complete & lost)
            lost.update(previously_completed - complete)
            if complete - previously_completed:
                previously_completed.update(complete)
                scheduler.workerRemoved("worker", host, "lost for the test")
            if monotonic() > deadline:
                spark.sparkContext.cancelAllJobs()

    with ThreadPoolExecutor() as pool:
        future = pool.submit(inject_worker_failures, get_shuffle_ids())
        try:
            yield recomputed
        finally:
            stop.set()
        future.result()


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, name):
    documents_df = make_documents_df(
        spark, generate_overlapping_corpus(seed=5, documents=60)
    )
    expected = sorted(OPERATORS[name](documents_df).collect())
    with losing_shuffle_output(spark) as recomputed:
        actual = sorted(OPERATORS[name](documents_df).collect())
    assert recomputed and actual == expected
