"""Business defaults. Each can be overridden by an argument to the jobs that use it."""

from datetime import date, datetime

# Default as-of timestamp for reports. It is fixed so that reports are reproducible; the
# scheduled refresh uses the current time instead.
REPORT_TIME = datetime(2025, 6, 16, 12)

# Start date for historical reports rebuilt from the extracts.
HISTORY_START = date(2022, 1, 1)

# Stock account id of the company's own warehouse.
OWN_WAREHOUSE = 1

# Base URL of the order system's stock search; size filters are appended to it.
STOCK_SEARCH_URL = "https://erp.example/stock?present=1"
