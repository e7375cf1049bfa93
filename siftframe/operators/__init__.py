"""General-purpose operators: DataFrame-to-DataFrame functions, and fitted transformers with a ``transform`` method.

Shared conventions:

- Missing means null or NaN. Zeros and empty strings are not missing.
- Column names are plain strings and may contain dots or spaces. Names that start with ``_`` are reserved.
- ``by`` lists the grouping columns. Rows with a missing group key are excluded from grouped summaries.
- Operators never modify their input. Many evaluate it more than once, so it must be deterministic.
"""
