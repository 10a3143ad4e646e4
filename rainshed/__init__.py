"""A Spark lakehouse for village weather forecasts and regional risk analytics."""

from rainshed.session import configure, get_session
from rainshed.storage.lake import Lake

__all__ = ["Lake", "configure", "get_session"]
