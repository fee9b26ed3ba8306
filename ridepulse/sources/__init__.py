"""Table schemas, validated reads and report sinks."""

from ridepulse.sources.monthly_store import store_delivery, stored_months, stored_trips
from ridepulse.sources.schemas import MAIN_TABLES, SCHEMAS, TARGET_TABLES
from ridepulse.sources.tables import RideTables, load_catalog_tables, load_tables, read_table, register_catalog_tables
from ridepulse.sources.versions import read_current

__all__ = ["MAIN_TABLES", "SCHEMAS", "TARGET_TABLES", "RideTables", "load_catalog_tables", "load_tables",
           "read_current", "read_table", "register_catalog_tables", "store_delivery", "stored_months", "stored_trips"]
