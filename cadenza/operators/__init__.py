"""Reusable DataFrame operators: catalog matching, top-k, distinct rows, ids and skew-safe lag."""
