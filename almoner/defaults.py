"""Default dates and window lengths for jobs."""

from datetime import date, timedelta

# The date on which extracts are built and new donors are scored.
RUN_DATE = date(2026, 1, 1)

# Features look back from an as-of date and labels look forward from it.
AS_OF = date(2023, 11, 26)

# Models are trained as of the first date and evaluated out of time ("oot") a year later.
SPLITS = {"train": AS_OF, "oot": AS_OF + timedelta(days=365)}

# Donors are scored a week before the next Giving Tuesday.
SCORING_DATE = date(2025, 11, 25)

# A donor is modelled if they were active within this many months before the as-of date.
ELIGIBILITY_MONTHS = 24

# The campaign window in which a donor's favourite school or teacher may have an open project.
HORIZON_DAYS = 7

# The campaign as-of date and giving measurement window for the cohort datasets.
CAMPAIGN_AS_OF = date(2024, 7, 1)
CAMPAIGN_DAYS = 90

SEED = 42
