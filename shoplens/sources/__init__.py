"""Declared schemas, raw-table readers, staging and table writers."""
