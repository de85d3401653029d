"""Jobs and queries over a folder of tables; each takes ``(spark, tables_dir, ...)``.

Parameters default to the batch calendar of the tables: the newest batch date is not yet paid,
the one before it has responses landed.
"""

import datetime as dt

NEW_BATCH_DATE = dt.date(2025, 11, 28)
ANSWERED_BATCH_DATE = dt.date(2025, 11, 27)
SUMMARY_BATCH_DATE = dt.date(2025, 11, 26)
FACT_HIGH_WATER = dt.date(2025, 11, 14)
HISTORY_START = dt.date(2025, 9, 1)
