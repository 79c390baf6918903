"""Numerical solvers that fit models from Spark aggregates and passes over the data."""
