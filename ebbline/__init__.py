"""Customer-churn analytics over retail invoice lines, on Apache Spark."""

from ebbline.config import ChurnConfig
from ebbline.errors import NotEnoughDataError, SchemaError
from ebbline.session import get_session

__all__ = ["ChurnConfig", "NotEnoughDataError", "SchemaError", "get_session"]
