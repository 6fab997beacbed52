"""Joins, ordering operations and iterative algorithms that handle data skew."""
