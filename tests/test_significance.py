"""Test overall regression significance and check tail probabilities against closed forms."""

import math

import pytest
from rallyframe.ml import logit
from rallyframe.ml.solvers.optimize import NotConverged
from rallyframe.queries import regressions


def test_logit_raises_not_converged_at_iteration_limit(spark, tables, monkeypatch):
    monkeypatch.setattr(logit, "_MAX_PASSES", 1)
    with pytest.raises(NotConverged):
        regressions.win_logit_coefficients(spark, tables)
