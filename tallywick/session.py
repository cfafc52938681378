"""Spark session creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Loops and micro-batches reuse more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Maps (session, setting) to the original value followed by each active override, oldest first.
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with sessions created elsewhere."""
    builder = SparkSession.builder.appName("tallywick")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` inside a `with` block and restore the previous values on exit.

    Blocks in different threads may overlap and exit in any order. The most recent active override
    takes precedence, and the last block to exit restores the original value.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    token = object()
    with _OVERRIDES_LOCK:
        values = _ACTIVE_OVERRIDES.get((spark, name)) or {
            spark: spark.conf.get(name, None)
        }
        spark.conf.set(name, value)
        values[token] = value
        _ACTIVE_OVERRIDES[spark, name] = values
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            del values[token]
            *earlier_values, latest_value = values.values()
            if not earlier_values:
                del _ACTIVE_OVERRIDES[spark, name]
            if latest_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, latest_value)
