"""Defaults shared by the built-in reports."""

from datetime import date

# The default as-of date for reports. A fixed date keeps reruns comparable.
REPORT_DATE = date(2026, 1, 1)

# The last complete calendar year as of that date.
REPORT_YEAR = REPORT_DATE.year - 1
