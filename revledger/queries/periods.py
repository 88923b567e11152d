"""Reporting dates used by the predefined queries."""

from datetime import date

# Date range that the daily job is scheduled to have loaded.
FIRST_LOAD = date(2023, 1, 1)
LAST_LOAD = date(2023, 7, 15)

FIRST_QUARTER_CLOSE = date(2023, 3, 31)
HALF_YEAR_CLOSE = date(2023, 6, 30)
JANUARY = (date(2023, 1, 1), date(2023, 1, 31))
RANKING_YEAR = 2021
