"""Operators: DataFrame-to-DataFrame steps of the customer lake, composable
with ``DataFrame.transform``."""
