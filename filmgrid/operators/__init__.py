"""Reusable relational operators built from DataFrame primitives."""

from filmgrid.operators.core import (
    has_all,
    missing_members,
    rank_by_counts,
    top_k,
    top_n_per_group,
)

__all__ = ["has_all", "missing_members", "rank_by_counts", "top_k", "top_n_per_group"]
