"""Scalar expressions, aggregate expressions and probability distributions."""
