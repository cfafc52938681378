"""The support backlog over time."""

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators.calendar import daily_concurrency
from tallywick.sources.tables import read_table


def ticket_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return opened and closed ticket counts, and end-of-day and peak backlog, by priority and day.

    Tickets whose `closed_at` is not after their `opened_at` are excluded.
    """
    tickets = read_table(spark, sf_dir, "tickets")
    return daily_concurrency(
        tickets, ["priority"], "opened_at", "closed_at"
    ).withColumnsRenamed(
        {
            "date": "backlog_date",
            "started": "opened_count",
            "ended": "closed_count",
            "open_at_end": "backlog",
            "peak": "peak_open",
        }
    )
