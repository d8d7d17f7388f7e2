"""Default parameters. Jobs and queries take these as arguments and never read the system clock."""

from datetime import date

# Default reference date for determining whether a facility is still active.
AS_OF = date(2025, 1, 21)

# Date range covered by trend reports.
PERIOD_START = date(2012, 1, 1)
PERIOD_END = date(2022, 12, 31)

# Minimum address similarity score (0-100) for a match.
MATCH_THRESHOLD = 85

COUNTRY = "Netherlands"
