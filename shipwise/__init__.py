"""Order-fulfilment and multi-warehouse stock analytics on Spark DataFrames."""

from shipwise.config import ReportConfig
from shipwise.sources.tables import Warehouse

__all__ = ["ReportConfig", "Warehouse"]
