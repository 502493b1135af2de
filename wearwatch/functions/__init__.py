"""Shared helpers for the operators: column expressions and skew-tolerant grouping and window operations."""
