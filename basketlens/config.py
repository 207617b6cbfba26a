"""Run parameters shared by the jobs."""

from __future__ import annotations

from datetime import date

# Reporting date of the shop's export snapshot (purchases run to 2023-04-30).
# Recency is measured up to this day; it is a parameter, never "today".
REPORT_DATE = date(2023, 5, 1)
