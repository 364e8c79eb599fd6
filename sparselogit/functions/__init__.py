"""Column expressions shared by the operators: logistic link, stable softplus,
dot products and the seeded split hash."""

from sparselogit.functions.expressions import (
    dot, is_finite, sigmoid, softplus, split_hash,
)
