"""Sparse (L1-penalised) binary logistic regression on Spark DataFrames.

Prepare labelled tables, train with distributed proximal coordinate descent,
score, evaluate and compare models.  Every data-sized step is a Spark job;
only model-sized state (coefficients, gradients, curvature) reaches the
Spark driver.
"""

from sparselogit.operators.training import SparseLogisticRegression, SparseLogisticModel

__all__ = ["SparseLogisticRegression", "SparseLogisticModel"]
