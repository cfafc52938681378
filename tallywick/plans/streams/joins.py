"""Stream-stream and stream-static joins on the event stream."""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywick.operators.intervals import interval_join
from tallywick.operators.joins import HotKeys, lookup
from tallywick.plans.shared import events_of_type, member_events
from tallywick.sources.scratch import resolve_output_folder
from tallywick.sources.stored import Progress, StoredTable
from tallywick.sources.tables import read_table
from tallywick.streaming.clock import ArrivalTolerance, to_watermark_time
from tallywick.streaming.joins import EventStream, join_streams
from tallywick.streaming.replay import replay
from tallywick.streaming.sinks import FileSink, write_batches

_ATTRIBUTION_KEY = ["member_id", "product_id"]
_ATTRIBUTION_WINDOW = timedelta(hours=6)
# Maps each event type to its ID and timestamp column names in the join output.
_JOIN_SIDE_COLUMNS = {
    "click": ("click_id", "clicked_at"),
    "purchase": ("purchase_id", "purchased_at"),
}
_ATTRIBUTION_COLUMNS = [
    "click_id",
    "purchase_id",
    *_ATTRIBUTION_KEY,
    "clicked_at",
    "purchased_at",
]
_ATTRIBUTION_SINK_SCHEMA = """
    click_id BIGINT, purchase_id BIGINT, member_id BIGINT, product_id BIGINT,
    clicked_at TIMESTAMP_NTZ, purchased_at TIMESTAMP_NTZ, kind STRING
"""


def stream_join(
    spark: SparkSession,
    sf_dir: str,
    *,
    wait_hours: int = 24,
    flooded: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Match clicks to purchases of the same product within six hours, using a stream-stream join.

    State is retained for events that arrive up to `wait_hours` late. Later events are joined at
    read time. Set `flooded` if individual events are heavily duplicated.
    """
    events = (
        read_table(spark, sf_dir, "activity_log")
        .where(F.col("event_type").isin(*_JOIN_SIDE_COLUMNS))
        .select(
            "event_id", *_ATTRIBUTION_KEY, "event_type", "event_time", "received_at"
        )
    )
    sink = FileSink(spark, resolve_output_folder(spark, output_dir, "attribution"))
    job = partial(
        start_attribution,
        sink=sink,
        punctuality=ArrivalTolerance(late=timedelta(hours=wait_hours)),
        hot_keys=attribution_hot_keys(events, sink),
        flooded=flooded,
    )
    replay(events, "received_at", job, sink.path)
    return read_attribution(sink)


def stream_enrich(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Enrich streaming purchases with account country, plan and product category."""
    events = events_of_type(
        read_table(spark, sf_dir, "activity_log"), "purchase"
    ).select(
        "event_id",
        "account_id",
        "product_id",
        "event_type",
        "event_time",
        "received_at",
        "amount",
    )
    target = StoredTable(
        spark, resolve_output_folder(spark, output_dir, "enriched_purchases")
    )
    job = partial(
        start_enrichment,
        accounts=read_table(spark, sf_dir, "accounts"),
        products=read_table(spark, sf_dir, "products"),
        target=target,
    )
    replay(events, "received_at", job, target.path)
    return target.read()


def attribution_hot_keys(history: DataFrame, sink: FileSink) -> dict[str, HotKeys]:
    """Return the hot member-product join keys for clicks and for purchases.

    Hot keys determine the state layout, so they are detected before the first run and persisted
    with the sink.
    """
    hot_keys = {}
    for event_type in _JOIN_SIDE_COLUMNS:
        hot_key_table = StoredTable(sink.spark, f"{sink.path}/hot_{event_type}_keys")
        events = _product_events(history, event_type)
        if not sink.has_started() and (
            detected := HotKeys.find(events, _ATTRIBUTION_KEY)
        ):
            hot_key_table.replace(detected.table)
        if hot_key_table.exists():
            hot_keys[event_type] = HotKeys(_ATTRIBUTION_KEY, hot_key_table.read())
    return hot_keys


def start_attribution(
    events: DataFrame,
    sink: FileSink,
    punctuality: ArrivalTolerance = ArrivalTolerance(),
    hot_keys: Mapping[str, HotKeys] | None = None,
    flooded: bool = False,
) -> StreamingQuery:
    """Start a query that joins on-time clicks and purchases, appending matches as `kind` "pair".

    Each event is also appended individually, as "punctual" (within the arrival tolerance) or
    "straggler" (outside it), for use by `read_attribution`.
    """
    is_on_time = punctuality.holds("event_time", "received_at")
    kind = F.when(is_on_time, "punctual").otherwise("straggler").alias("kind")
    event_dfs, join_sides = [], []
    for event_type, (id_col, time_col) in _JOIN_SIDE_COLUMNS.items():
        side_cols = [
            F.col("event_id").alias(id_col),
            F.col("event_time").alias(time_col),
        ]
        event_df = _product_events(events, event_type).select(
            *_ATTRIBUTION_KEY, *side_cols, kind
        )
        on_time_events = event_df.where(F.col("kind") == "punctual").drop("kind")
        side_hot_keys = (hot_keys or {}).get(event_type)
        event_dfs.append(event_df)
        join_sides.append(
            EventStream(on_time_events, id_col, time_col, side_hot_keys, flooded)
        )
    pairs = join_streams(
        *join_sides,
        _ATTRIBUTION_KEY,
        within=_ATTRIBUTION_WINDOW,
        delay=punctuality.delay,
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return sink.start(
        reduce(union, event_dfs, pairs.withColumn("kind", F.lit("pair"))), ["kind"]
    )


def read_attribution(sink: FileSink) -> DataFrame:
    """Union the streaming matches with batch matches for events outside the arrival tolerance."""
    sink_df = sink.read(_ATTRIBUTION_SINK_SCHEMA)

    def get_side(event_type: str, *kinds: str) -> DataFrame:
        id_col, time_col = _JOIN_SIDE_COLUMNS[event_type]
        watermark_time = to_watermark_time(F.col(time_col)).alias(f"{event_type}_clock")
        filtered = sink_df.where(F.col("kind").isin(*kinds) & F.col(id_col).isNotNull())
        return filtered.select(
            *_ATTRIBUTION_KEY, id_col, time_col, watermark_time
        ).distinct()

    def join(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
        time_cols = ("click_clock", "purchase_clock")
        pairs = interval_join(
            clicks, purchases, _ATTRIBUTION_KEY, *time_cols, _ATTRIBUTION_WINDOW
        )
        return pairs.select(_ATTRIBUTION_COLUMNS)

    return (
        sink_df.where(F.col("kind") == "pair")
        .select(_ATTRIBUTION_COLUMNS)
        .union(
            join(
                get_side("click", "straggler"),
                get_side("purchase", "punctual", "straggler"),
            )
        )
        .union(join(get_side("click", "punctual"), get_side("purchase", "straggler")))
    )


def start_enrichment(
    events: DataFrame, accounts: DataFrame, products: DataFrame, target: StoredTable
) -> StreamingQuery:
    """Append enriched purchases to `target`, with nulls for unmatched accounts or products."""
    accounts = accounts.select(
        "account_id", F.lit(True).alias("is_known"), "country", "plan_code"
    )
    products = products.select("product_id", "category")
    account_known = F.col("is_known").isNotNull().alias("account_known")

    def enrich_batch(
        table: StoredTable, purchases: DataFrame, progress: Progress
    ) -> None:
        with_account = lookup(purchases, accounts, ["account_id"])
        joined = lookup(
            with_account, products, ["product_id"], distributed_like=purchases
        )
        enriched = joined.select(
            "event_id",
            "event_time",
            "amount",
            account_known,
            "country",
            "plan_code",
            "category",
        )
        table.append(enriched, progress)

    return write_batches(events_of_type(events, "purchase"), target, enrich_batch)


def _product_events(events: DataFrame, event_type: str) -> DataFrame:
    return events_of_type(member_events(events), event_type).where(
        F.col("product_id").isNotNull()
    )
