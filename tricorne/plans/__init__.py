"""Query plan helpers for the operators: materialization, skew-safe joins, row numbering, selection and concurrency."""
