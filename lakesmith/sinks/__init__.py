"""Sinks: CSV landing and table writes with schema rules."""

from lakesmith.sinks.csv import write_csv
from lakesmith.sinks.tables import (
    SchemaConflict,
    check_disjoint,
    stored_schema,
    write_table,
)

__all__ = ["SchemaConflict", "check_disjoint", "stored_schema", "write_csv", "write_table"]
