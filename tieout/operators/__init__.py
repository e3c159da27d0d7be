"""Reusable DataFrame transformations: the core reconciliation, and skew-resistant joins, ranks and quantiles."""
