"""Time-based train/test split of ads by launch date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from launchlens.functions.sqltext import literal
from launchlens.settings import WINDOW_DAYS, DateRange

# Default launch range for scored ads, in days before the run date. Even the most recent ads have
# finished their four weeks, and their late conversions have arrived.
_OLDEST_SCORED, _YOUNGEST_SCORED = 147, 47


@dataclass(frozen=True)
class LaunchSplit:
    """Train on ads launched before `train_before`, and score those launched in `scored`."""

    train_before: date
    scored: DateRange

    def __post_init__(self) -> None:
        if self.scored.first < self.train_before + timedelta(WINDOW_DAYS - 1):
            raise ValueError(
                "Scored ads must launch after the training ads' outcomes are known"
            )

    @classmethod
    def for_run(cls, run_date: date) -> LaunchSplit:
        """Score recent finished launches, and train on those that had finished before them."""
        first = run_date - timedelta(_OLDEST_SCORED)
        last = run_date - timedelta(_YOUNGEST_SCORED)
        return cls(first - timedelta(WINDOW_DAYS), DateRange(first, last))

    def training_ads(self, ads: DataFrame) -> DataFrame:
        return ads.filter(f"first_spend_date < {literal(self.train_before)}")

    def scored_ads(self, ads: DataFrame) -> DataFrame:
        return ads.filter(self.scored.covers("first_spend_date"))
