"""The game's configured report settings.

These are the values the scheduled jobs run with; every one can be overridden by
passing another ``ReportParams`` or ``TimelineParams`` to a job.
"""

import datetime as dt

from payscope.params import ReportParams, TimelineParams

# The two offer-price experiments compared by the offer report.
OFFER_PRICE_EXPERIMENTS = ("exp_offer_price_24", "exp_offer_price_25")

# Starter bundles that always keep their own report row.
PINNED_OFFERS = ("sk.bundle_start_s", "sk.bundle_start_m", "sk.bundle_start_l")

# The report is read the day after the event log ends.
REPORT = ReportParams(
    cohort_start=dt.date(2024, 6, 7),
    cohort_end=dt.date(2024, 7, 5),
    experiments=OFFER_PRICE_EXPERIMENTS,
    as_of=dt.date(2024, 8, 21),
    pinned=PINNED_OFFERS,
    n_days=7,
    top_n=10,
)

# Options the report page offers.
N_DAYS_OPTIONS = (3, 7, 14)
TOP_N_OPTIONS = (5, 10, 20)
PLATFORM_OPTIONS = ("Android", "iOS", "All")
COUNTRY_GROUP_OPTIONS = ("All", "T0", "T1, T2")

# Internal QA account reviewed by support; its timeline is the default one.
QA_USER_ID = 8540370747962193647
TIMELINE = TimelineParams(as_of=dt.date(2024, 8, 20), days_back=1, events="")

# Backfill range for report trend charts: cohort start to the report date.
BACKFILL_FIRST = dt.date(2024, 6, 7)
BACKFILL_LAST = dt.date(2024, 8, 21)

# Offers are recommended from what happened before this time.
RECOMMENDED_FROM = dt.datetime(2024, 7, 16, tzinfo=dt.timezone.utc)

# Days that are watched for unusual figures: from four weeks of play on, until the logs end.
ALERTS_FIRST = dt.date(2024, 6, 24)
ALERTS_LAST = dt.date(2024, 8, 20)
