"""Custom per-key state with event-time timeouts that do not evict the state."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywick.functions.times import epoch_micros, from_epoch_micros
from tallywick.operators.ranking import latest_per_key
from tallywick.operators.user_functions import Aggregate, aggregate_stream
from tallywick.sources.scratch import materialize, temporary_folder
from tallywick.sources.stored import Progress, StoredTable
from tallywick.streaming.sinks import UpdateLog, write_batches

UpdateRule = Aggregate | Callable[[GroupedData], DataFrame]

# The partition value is the first day of the period that the partition covers.
_LAST_SEEN_DAY_COLUMN = "last_seen_day"


@dataclass(frozen=True)
class KeyedState:
    """A stored table with the current state and a `dormant` flag for each `key`.

    A key is dormant while its `last_seen` is more than `timeout` behind the maximum across all
    keys. Spark's built-in event-time timeouts require a watermark, which drops late rows and has
    only millisecond precision. Instead, state stays in the state store and timeouts are detected
    as each batch is written. The table is partitioned by `last_seen` into periods of half the
    timeout (at least one day), so only the expiring partitions need to be scanned for timeouts.
    """

    table: StoredTable
    key: Sequence[str]
    last_seen: str
    timeout: timedelta

    def start(self, stream: DataFrame, update_rule: UpdateRule) -> StreamingQuery:
        """Apply `update_rule` to `stream`, maintaining state across batches and restarts.

        The rule returns the new state of each updated key, whose `last_seen` must be non-null and
        non-decreasing. It is either a Python `Aggregate` or a function of the stream grouped by key.
        An `Aggregate` or a function that calls `agg` is combined map-side and so handles hot keys.
        Use `applyInPandasWithState` in update mode for logic that does not support partial
        aggregation, but note that it processes all of a key's rows in a batch in a single task.
        """
        if isinstance(update_rule, Aggregate):
            state_df = aggregate_stream(stream, self.key, update_rule)
        else:
            state_df = update_rule(stream.groupBy(*self.key))
        return write_batches(
            state_df,
            replace(self.table, partition_by=_LAST_SEEN_DAY_COLUMN),
            self._store,
            "update",
        )

    def read(self) -> DataFrame:
        return UpdateLog(self.table, self.key).read().drop(_LAST_SEEN_DAY_COLUMN)

    def _store(
        self, table: StoredTable, batch_df: DataFrame, progress: Progress
    ) -> None:
        previous_micros = table.progress().get("clock_micros")
        with temporary_folder(table.spark, "batch") as folder:
            updated_df = materialize(batch_df, folder)
            max_event_time = F.greatest(
                epoch_micros(F.max(self.last_seen)), F.lit(previous_micros)
            )
            current_micros = updated_df.agg(max_event_time).first()[0]
            changed_df = updated_df
            if previous_micros is not None:
                timed_out_df = self._timed_out(table, previous_micros, current_micros)
                changed_df = updated_df.unionByName(
                    timed_out_df.join(updated_df, list(self.key), "left_anti")
                )
            day = F.unix_date(F.to_date(self.last_seen))
            period_start = day - F.pmod(day, F.lit(self._period_days))
            flagged_df = changed_df.withColumns(
                {
                    "dormant": self._is_dormant(current_micros),
                    _LAST_SEEN_DAY_COLUMN: period_start,
                }
            )
            UpdateLog(table, self.key).record(
                table, flagged_df, {**progress, "clock_micros": current_micros}
            )

    def _timed_out(
        self, table: StoredTable, previous_micros: int, current_micros: int
    ) -> DataFrame:
        """Return the state of keys active at `previous_micros` but dormant at `current_micros`.

        Only the keys are read from partitions newer than the expiring ones.
        """
        first_day, last_day = (
            (timedelta(microseconds=micros) - self.timeout).days
            for micros in (previous_micros, current_micros)
        )
        start_days = {
            name: int(name.removeprefix(f"{_LAST_SEEN_DAY_COLUMN}="))
            for name in table.partitions()
        }

        def get_partitions_since(day: int) -> set[str]:
            return {
                name
                for name, start in start_days.items()
                if start + self._period_days > day
            }

        candidates_df = table.read(
            {
                name
                for name in get_partitions_since(first_day)
                if start_days[name] <= last_day
            }
        )
        expired_df = candidates_df.where(
            ~self._is_dormant(previous_micros) & self._is_dormant(current_micros)
        )
        active_df = table.read(get_partitions_since(last_day)).where(
            ~self._is_dormant(current_micros)
        )
        return (
            latest_per_key(expired_df, self.key, ["batch_id"])
            .join(active_df, list(self.key), "left_anti")
            .drop("dormant", "batch_id", _LAST_SEEN_DAY_COLUMN)
        )

    @property
    def _period_days(self) -> int:
        return max(1, self.timeout.days // 2)

    def _is_dormant(self, clock_micros: int | None) -> Column:
        max_event_time = from_epoch_micros(F.lit(clock_micros).cast("bigint"))
        return F.col(self.last_seen) < max_event_time - self.timeout
