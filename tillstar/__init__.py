"""Build a sales star schema from raw, multi-source retail data with Apache Spark."""

from tillstar.session import build_session
from tillstar.sources.catalog import Catalog
from tillstar.sources.database import Database
from tillstar.sources.folder import Folder
from tillstar.star import Star

__all__ = ["Catalog", "Database", "Folder", "Star", "build_session"]
