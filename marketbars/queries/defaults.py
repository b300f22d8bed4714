"""Default arguments for the predefined queries."""

from datetime import date

from marketbars.settings import IndicatorSettings, Period, run_cutoff

BENCHMARK = "ZUQIX11.SA"
CHARTED_TICKER = "QAVOR4.SA"

RUN_PERIOD = Period.ending(date(2025, 3, 31))
SCHEDULED_DAYS = (date(2025, 3, 29), date(2025, 3, 30), date(2025, 3, 31))
COMPARED_DAYS = (date(2025, 3, 28), date(2025, 3, 31))
AUDIT_TIMESTAMP = run_cutoff(date(2025, 2, 28))

HISTORY_UPDATED_AT = run_cutoff(date(2023, 3, 31))
LOAD_BOUNDARIES = (date(2023, 2, 28), date(2023, 3, 30))
TRAINING_CUTOFF = date(2022, 10, 1)

SHORT_TERM_SETTINGS = IndicatorSettings(
    short_window=10, long_window=30, rsi_window=7, band_window=10
)

# Bucket count for stores with frequent writes or only full scans, where partitioning by ticker isn't worth the cost.
STORE_BUCKETS = 8
