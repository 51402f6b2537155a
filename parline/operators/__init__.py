"""Operators: DataFrame-to-DataFrame steps of the model, reports and checks."""
