"""Validated settings for the offer report and the event timeline."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

PLATFORMS = ("Android", "iOS", "All")
ALL = "All"


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class ReportParams:
    """Settings of one offer A/B report.

    cohort_start / cohort_end: inclusive registration-date window of the cohort.
    experiments: experiment ids whose assignments are pooled into one cohort.
    as_of: the day the report is read; a user is mature for ``n_days`` when
        ``as_of - registration_date - 1 > n_days``.
    events_since: lower UTC date bound on purchases and offer events
        (defaults to ``cohort_start``).
    platform: ``Android``, ``iOS`` or ``All``.
    country_group: a tier label such as ``T0`` or ``T1, T2``; a tier is kept when
        the label is LIKE ``%tier%``. ``All`` turns the filter off.
    n_days: first purchases before this retention day are compared (strict).
    top_n: how many popular unpinned first-purchase offers keep their own row.
    pinned: offers that always keep their own row.
    horizon: last retention day kept in the fact table.
    """

    cohort_start: dt.date
    cohort_end: dt.date
    experiments: tuple[str, ...]
    as_of: dt.date
    pinned: tuple[str, ...] = ()
    events_since: dt.date | None = None
    platform: str = ALL
    country_group: str = ALL
    n_days: int = 7
    top_n: int = 10
    horizon: int = 14
    show_event: str = "ActivateOffer"
    control: str = "0"
    test: str = "1"

    def __post_init__(self) -> None:
        object.__setattr__(self, "cohort_start", _as_date(self.cohort_start))
        object.__setattr__(self, "cohort_end", _as_date(self.cohort_end))
        object.__setattr__(self, "as_of", _as_date(self.as_of))
        object.__setattr__(self, "events_since", _as_date(self.events_since) or self.cohort_start)
        object.__setattr__(self, "experiments", tuple(self.experiments))
        object.__setattr__(self, "pinned", tuple(self.pinned))
        if self.cohort_end < self.cohort_start:
            raise ValueError("cohort_end precedes cohort_start")
        if not self.experiments:
            raise ValueError("at least one experiment id is required")
        if self.platform not in PLATFORMS:
            raise ValueError(f"platform must be one of {PLATFORMS}")
        if self.n_days < 1 or self.top_n < 0 or self.horizon < 0:
            raise ValueError("n_days must be positive, top_n and horizon non-negative")

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)


@dataclass(frozen=True)
class TimelineParams:
    """Settings of a user timeline: look-back of ``days_back`` days before ``as_of``
    (``days_back + 1`` calendar days) and an optional comma-separated event-name filter."""

    as_of: dt.date
    days_back: int = 1
    events: str = ""
    tokens: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", _as_date(self.as_of))
        if self.days_back < 0:
            raise ValueError("days_back must be non-negative")
        object.__setattr__(self, "tokens", tuple(t.strip() for t in self.events.split(",")))

    @property
    def filters_names(self) -> bool:
        """False when any token is empty: then every event name passes, NULL included."""
        return all(self.tokens)
