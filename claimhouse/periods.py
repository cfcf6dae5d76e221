"""Business dates used by the predefined queries. The underlying jobs and reports accept any date."""

from datetime import date, datetime

# Last day of the reporting period. Reserves, exposure and ages are calculated as of this date.
VALUATION_DATE = date(2025, 12, 31)

# First month of the reporting period.
FIRST_MONTH = date(2021, 1, 1)

# Year-end run dates for the Silver and Gold loads.
YEAR_END_RUN_DATES = (date(2023, 12, 31), date(2024, 12, 31), VALUATION_DATE)

# Streaming takes over from backfilled history after this date.
STREAM_CUTOVER_DATE = date(2024, 12, 31)

# Time at which the source tables were seeded from the initial files.
INITIAL_LOAD_TIME = datetime(2021, 12, 31, 22, 0, 0)

# Time of the next ingest from the source systems.
NEXT_INGEST_TIME = datetime(2026, 1, 31, 22, 0, 0)

# Models train on data before this date and score data on or after it.
SCORING_START_DATE = date(2024, 1, 1)

# Watermark of a table that has never been loaded, and default landing time for files with no timestamp in their name.
INITIAL_WATERMARK = datetime(1900, 1, 1)
