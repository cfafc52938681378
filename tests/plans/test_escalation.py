import os
from datetime import datetime
from statistics import mean

import pytest

from tallywick.plans.support.escalation import ticket_escalation_model
from tallywick.sources.stored import StoredTable
from tallywick.sources.tables import read_table
from tests.made_up_tables import generate_edge_case_tables, write_tables

PRIORITY_RANKS = {"low": 0, "high": 2, "urgent": 3}


def roc_auc(rows, score_fn):
    positive_scores = [score_fn(row) for row in rows if row.escalated]
    negative_scores = [score_fn(row) for row in rows if not row.escalated]
    return mean(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )


def test_holdout_scores_outperform_priority_baseline_and_are_calibrated(
    spark, tmp_path
):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scores = ticket_escalation_model(spark, data_dir, output_dir=str(tmp_path))
    priorities = read_table(spark, data_dir, "tickets").select("ticket_id", "priority")
    rows = scores.join(priorities, "ticket_id").where("escalated IS NOT NULL").collect()

    auc = roc_auc(rows, lambda row: row.score)
    assert auc > roc_auc(rows, lambda row: PRIORITY_RANKS.get(row.priority, 1))
    assert abs(mean(row.score - row.escalated for row in rows)) < 0.06
    metrics = StoredTable(spark, f"{tmp_path}/escalation_quality").read().first()
    assert metrics.roc_auc == pytest.approx(auc)
    assert metrics.converged


def test_reports_non_convergence_at_max_iterations(spark, sample_tables, tmp_path):
    ticket_escalation_model(
        spark, sample_tables, max_iterations=2, output_dir=str(tmp_path)
    )
    metrics = StoredTable(spark, f"{tmp_path}/escalation_quality").read().first()
    assert (metrics.iterations, metrics.converged) == (2, False)


def test_edge_case_tickets_are_scored_without_label_leakage(spark, tmp_path):
    tickets = generate_edge_case_tables(seed=1)["tickets"]
    holdout_ids = {
        row["ticket_id"] for row in tickets if row["opened_at"] >= datetime(2025, 10, 1)
    }
    relabeled = [
        row | {"escalated": True} if row["ticket_id"] in holdout_ids else row
        for row in tickets
    ]

    def score_tickets(name, rows):
        data_dir = write_tables(tmp_path / name, {"tickets": rows})
        return dict(
            ticket_escalation_model(spark, data_dir)
            .select("ticket_id", "score")
            .collect()
        )

    original_scores = score_tickets("original", tickets)
    assert original_scores.keys() == holdout_ids
    assert all(0 < score < 1 for score in original_scores.values())
    assert score_tickets("altered", relabeled) == pytest.approx(original_scores)


def test_score_defaults_to_one_half_without_labels(spark, tmp_path):
    ticket = {"ticket_id": 1, "opened_at": datetime(2025, 10, 1)}
    scores = ticket_escalation_model(
        spark, write_tables(tmp_path, {"tickets": [ticket]})
    )
    assert scores.collect() == [(1, 0.5, None)]
