from contextlib import ExitStack

import pytest
from pyspark.errors import IllegalArgumentException

from tallywick.session import session_settings

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
UNSET_CONFIG_KEY = "spark.tallywick.unsetInTests"


def test_nested_contexts_restore_previous_values(spark):
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: "7"}):
        with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: "9"}):
            with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: "7"}):
                assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "7"
            assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "9"
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "7"
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == original_value


def test_concurrent_contexts_unset_config_after_last_exit(spark):
    session = spark.newSession()
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session_settings(session, {UNSET_CONFIG_KEY: "on"}))
        second.enter_context(session_settings(session, {UNSET_CONFIG_KEY: "on"}))
        first.close()
        value_after_first_exit = session.conf.get(UNSET_CONFIG_KEY, None)
    assert (value_after_first_exit, session.conf.get(UNSET_CONFIG_KEY, None)) == (
        "on",
        None,
    )


def test_invalid_value_rolls_back_applied_settings(spark):
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    with pytest.raises(IllegalArgumentException):
        with session_settings(
            spark, {UNSET_CONFIG_KEY: "on", SHUFFLE_PARTITIONS_KEY: "many"}
        ):
            pytest.fail("The block must not run")
    assert (
        spark.conf.get(UNSET_CONFIG_KEY, None),
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
    ) == (None, original_value)
