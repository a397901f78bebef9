"""Evaluation and comparison jobs agree with their reference SQL; tests have exact answers."""

import os

import numpy as np
import pytest
from exceedance.plans import evaluation, evaluation_sql
from tests.oracle import assert_same, duck

JOBS = [
    "confusion_matrix", "binary_metrics", "pr_curve", "roc_curve", "best_threshold", "threshold_sweep",
    "seed_ensemble", "seed_summary", "size_curve", "leaderboard", "apply_threshold", "score_probability",
    "pair_runs", "metric_delta", "seed_wins",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    assert_same(getattr(evaluation, name)(spark, root), duck(root), getattr(evaluation_sql, name.upper() + "_SQL"))


def test_block_resample_lays_blocks_out_after_the_shuffle(spark, sf001):
    """Each block stands for up to 24 positions; only the blocks are sent between tasks."""
    plan = evaluation.block_resample(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate explode(")]
