"""Evaluation metrics for DataFrames with a ``score`` in [0, 1] and an ``outcome`` of 0 or 1."""
