"""Operators and jobs for preparing language-model training text on Spark."""
