"""Test that the iterative classifiers converge to a reference optimum and predict accurately."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest
from larder.runtime.execution import releasing_shuffles
from tests import brute_force


class DenseDataset:
    """The cleaned training recipes as a dense TF-IDF matrix, and the test recipes as rows."""

    def __init__(self, recipes):
        dispositions = brute_force.assign_dispositions(recipes)
        self.train = [row for row in recipes if dispositions[row[0]] == "train"]
        self.test = sorted(row for row in recipes if dispositions[row[0]] == "test")
        self.order = brute_force.get_label_order(recipes)
        self.num_features = len({token for row in recipes for token in row[2]})
        reference_model = brute_force.NaiveBayes(
            self.train, self.order, self.num_features
        )
        self.idf = np.array(
            [reference_model.idf(bucket) for bucket in range(self.num_features)]
        )
        self.features = self.matrix(self.train)
        self.deviation = self.features.std(axis=0, ddof=1)
        has_variance = self.deviation > 0
        centred = self.features - self.features.mean(axis=0)
        self.standardized = centred[:, has_variance] / self.deviation[has_variance]
        self.cuisines = np.array([row[1] for row in self.train], dtype=object)

    def matrix(self, rows):
        counts = np.zeros((len(rows), self.num_features))
        for vector, row in zip(counts, rows, strict=True):
            for bucket, count in brute_force.vectorize_tokens(
                row[2], self.num_features
            ).items():
                vector[bucket] = count
        return counts * self.idf


@pytest.fixture(scope="module")
def dense(awkward_recipes):
    return DenseDataset(awkward_recipes)


def softmax(scores):
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def minimize_logistic_objective(features, one_hot_labels):
    """Return the minimum L2-regularized log loss, estimated by gradient descent with momentum."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], 0.01), 0)[:, None]
    weights = velocity = np.zeros((design.shape[1], one_hot_labels.shape[1]))
    learning_rate = len(design) / np.linalg.norm(design, 2) ** 2
    for _ in range(4000):
        gradient = (
            design.T @ (softmax(design @ weights) - one_hot_labels) / len(design)
            + penalty * weights
        )
        velocity = 0.98 * velocity - learning_rate * gradient
        weights = weights + velocity
    return (
        -np.log(softmax(design @ weights)[one_hot_labels]).mean()
        + (penalty * weights**2).sum() / 2
    )


def minimize_hinge_objective(features, signed_labels, reg_param):
    """Return the lowest L2-regularized hinge loss from subgradient descent with step size decay."""
    design = (
        np.column_stack([features, np.ones(len(features))]) * signed_labels[:, None]
    )
    penalty = np.append(np.full(features.shape[1], reg_param), 0)
    weights = np.zeros(design.shape[1])
    best_objective = np.inf
    for step in range(1, 20_000):
        slack = np.maximum(1 - design @ weights, 0)
        best_objective = min(best_objective, slack.mean() + penalty @ weights**2 / 2)
        weights -= (
            (penalty * weights - (slack > 0) @ design / len(design)) * 2 / np.sqrt(step)
        )
    return best_objective


def hinge_objective(dataset, parameters, signed_labels, reg_param):
    weights = parameters.sort_values("bucket")["weight"].to_numpy()
    (intercept,) = set(parameters["intercept"])
    loss = np.maximum(
        1 - signed_labels * (dataset.features @ weights + intercept), 0
    ).mean()
    return loss + reg_param / 2 * ((weights * dataset.deviation) ** 2).sum()


def assert_logistic_optimum(dataset, parameters_df):
    """Assert the objective is within 1% of the optimum; return cuisines, weights and intercepts."""
    parameters_pdf = parameters_df.toArrow().to_pandas()
    class_names = [name for name in dataset.order if name in set(dataset.cuisines)]
    pivoted_pdf = parameters_pdf.pivot(index="bucket", columns="cuisine")
    weights = pivoted_pdf["weight"][class_names].to_numpy()
    intercepts = pivoted_pdf["intercept"][class_names].to_numpy()[0]
    assert len(parameters_pdf) == len(class_names) * dataset.num_features
    np.testing.assert_allclose(
        pivoted_pdf["deviation"][class_names[0]], dataset.deviation, atol=1e-12
    )
    assert not weights[dataset.deviation == 0].any()

    one_hot_labels = dataset.cuisines[:, None] == np.array(class_names, dtype=object)
    loss = -np.log(
        softmax(dataset.features @ weights + intercepts)[one_hot_labels]
    ).mean()
    objective = loss + 0.01 / 2 * ((weights * dataset.deviation[:, None]) ** 2).sum()
    assert objective == pytest.approx(
        minimize_logistic_objective(dataset.standardized, one_hot_labels), rel=0.01
    )
    return class_names, weights, intercepts


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as stack:
        with releasing_shuffles(spark):
            stack.enter_context(releasing_shuffles(spark))
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"
