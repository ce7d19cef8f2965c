"""Sales and customer analytics for a digital music store, on PySpark."""

from tracktally.session import build_session
from tracktally.sources.store import Store
from tracktally.sources.stored_table import StoredTable

__all__ = ["Store", "StoredTable", "build_session"]
