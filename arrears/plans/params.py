"""Standard parameters of the scheduled report runs.

Jobs never read the wall clock: the report date and ranges are explicit
so that a rerun reproduces its result.
"""

import datetime as dt

REPORT_DATE = dt.date(2025, 10, 30)          # as-of date of portfolio and daily reports
REPORT_YEAR = 2024                           # year of the monthly and quarterly comparisons
RANGE_START = dt.datetime(2024, 4, 1)        # inclusive start of the ranged ledger reports
RANGE_END = dt.datetime(2024, 6, 30, 23, 59, 59, 999999)  # inclusive end (end of day)
MONTH_START = dt.date(2025, 10, 1)           # first day of the daily-history reports
TOP_LIMIT = 10                               # rows of the top-k reports
PAGE_SIZE = 20                               # worklist page size
MONTH_END = dt.date(2025, 10, 31)            # date of the month-end close
