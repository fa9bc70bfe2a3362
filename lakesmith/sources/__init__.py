"""Scans and sources: CSV and Parquet readers, inline rows, the customer
generator, object-store listings and the object-store settings."""

from lakesmith.sources.csv import CUSTOMER_CSV_SCHEMA, CSV_DIALECT, read_csv, read_landed_csv
from lakesmith.sources.generate import generate_customers
from lakesmith.sources.inline import from_rows
from lakesmith.sources.inventory import file_inventory, folder_inventory, list_files
from lakesmith.sources.object_store import delta_settings, s3a_settings
from lakesmith.sources.parquet import read_table

__all__ = [
    "CSV_DIALECT",
    "CUSTOMER_CSV_SCHEMA",
    "delta_settings",
    "file_inventory",
    "folder_inventory",
    "from_rows",
    "generate_customers",
    "list_files",
    "read_csv",
    "read_landed_csv",
    "read_table",
    "s3a_settings",
]
