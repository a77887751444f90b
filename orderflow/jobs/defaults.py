"""Default run parameters of the packaged entry points.

They describe one fixed, reproducible run over the landed tables: a clock
at the end of 2026, a demo salt, and the windows around it.  Production
callers pass their own values to the functions in :mod:`orderflow.plans`.
"""

import datetime as dt

SALT = "orderflow-demo-salt"
RUN_TS = dt.datetime(2026, 12, 20, 6, 0, 0)
# Business day of the incremental load and of single-day store queries.
LOAD_DAY = dt.date(2026, 12, 20)
STORED_DAY = dt.date(2026, 12, 19)
# "Today" of the look-back reloads, and their window length.
TODAY = dt.date(2026, 12, 20)
LOOKBACK_DAYS = 15
BATCH_DAYS = 3
FAILED_DAYS = (dt.date(2026, 12, 11),)
# Creation-time window of the listing queries: [start, end).
WINDOW_START = dt.datetime(2026, 11, 20, 0, 0, 0)
WINDOW_END = dt.datetime(2026, 12, 1, 0, 0, 0)
# Wall clock of the freshness check.
NOW_LOCAL = dt.datetime(2026, 12, 28, 18, 0, 0)
FRESHNESS_SECONDS = 900
# Day the stock-coverage report looks back from.
COVERAGE_DAY = dt.date(2026, 12, 19)
TOP_K = 10
PROMOTION_CATALOG = "mainCatalog"
MARKER = "None"
