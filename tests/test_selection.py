from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from larder.models import tuning
from larder.plans.study import StudySettings
from larder.queries.tuning import CROSS_VALIDATE_GRID_SQL


def select_best_trial(trials):
    best_score = max(trial.mean_f1 for trial in trials)
    return next(trial for trial in trials if trial.mean_f1 >= best_score - 1e-12)


def test_selection_minimizes_false_positive_rate_and_rejects_unknown_metrics():
    assert tuning.best_score_index([None, 0.3, 0.1, 0.1], "weighted_fpr") == 2
    assert tuning.best_score_index([None, 0.3, 0.1, 0.3], "accuracy") == 1
    with pytest.raises(ValueError, match="Unknown measures"):
        StudySettings(metric="luck")
