"""Reading raw tables, publishing views, exporting and keyed storage."""

from cartwright.sources.tables import load_raw, read_table, register_views

__all__ = ["load_raw", "read_table", "register_views"]
