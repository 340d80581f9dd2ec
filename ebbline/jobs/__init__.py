"""Batch jobs. Each takes an input and writes its results to an output path."""
