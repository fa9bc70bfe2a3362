"""Fixed parameters of the registered reports.

A fixed run stamp and fixed dates make the reports reproducible: rerunning one
gives the same rows.
"""

from __future__ import annotations

import datetime as dt

# Processing stamp of the reporting run (UTC).
RUN_TS = "2024-01-15 12:00:00"
# Instant at which the point-in-time snapshot is taken (UTC, end of June 2024).
AS_OF = "2024-06-30 23:59:59.999999"
# The drop date handled by the daily run, and that run's stamp (next day 06:00 UTC).
DAILY_DROP_DATE = dt.date(2024, 6, 14)
DAILY_RUN_TS = "2024-06-15 06:00:00"
# Key prefix listed by the file inventory.
INVENTORY_PREFIX = "processed/customers_processed/"
# Rows shown by the preview.
PREVIEW_ROWS = 10
