"""Default job dates for the fiscal year from April 2024 to March 2025."""

from datetime import UTC, date, datetime

FIRST_DAY = date(2024, 4, 1)
# Time of the first standalone gold refresh.
SEPTEMBER = datetime(2024, 9, 1, tzinfo=UTC)
# Customers with no orders since this cutoff are considered inactive.
OCTOBER = datetime(2024, 10, 1, tzinfo=UTC)
# Start of the month whose deliveries are rolled back.
DECEMBER = datetime(2024, 12, 1, tzinfo=UTC)
# Cutoff between the first and second runs of a backfill. Also the training cutoff for models.
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
# Time of the final load of the fiscal year.
YEAR_CLOSE = datetime(2025, 4, 2, tzinfo=UTC)
REPORTING_YEAR = 2025
