"""Default dates for the built-in queries."""

from datetime import date, datetime

BATCH_DATE = date(2024, 1, 15)
INGEST_RUN_TIME = datetime(2024, 1, 15, 1, 0, 0)

# As-of date for point-in-time lookups of customer attributes.
LOOKBACK_DATE = date(2023, 3, 31)

# Transactions delivered before this date form the historical load; the rest are merged incrementally.
DELIVERY_START = date(2023, 12, 1)

# Train/test cutoffs: models train on data before (or through) these dates and are evaluated on later data.
RISK_MODEL_SPLIT_DATE = date(2023, 10, 1)
CHURN_CUTOFF_DATE = date(2023, 10, 17)
FORECAST_ORIGIN = date(2024, 1, 1)
