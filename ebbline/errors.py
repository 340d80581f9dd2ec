"""Errors that callers are expected to handle."""


class SchemaError(ValueError):
    """A required column is missing or has the wrong data type."""


class NotEnoughDataError(ValueError):
    """There is not enough data to train a model: a split is empty, or the training set has only one class."""
