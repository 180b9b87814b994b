"""Helpers for fitting small models on bounded samples and converting matrices to and from Arrow."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, num_columns: int
) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, num_columns)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float, num_iterations: int = 25
) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return its weights, with the intercept last."""
    design_matrix = add_intercept(features)
    weights = np.zeros(design_matrix.shape[1])
    penalty = ridge * np.eye(design_matrix.shape[1])
    for _ in range(num_iterations):
        probs = sigmoid(design_matrix @ weights)
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + penalty
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) + ridge * weights
        )
    return weights
