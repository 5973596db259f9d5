"""Run dates and business rules. Transformations never read the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

WEEK_COUNT = 4
WEEKS = tuple(range(1, WEEK_COUNT + 1))
WINDOW_DAYS = 7 * WEEK_COUNT


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range; empty when `first` is after `last`."""

    first: date = date.min
    last: date = date.max

    @property
    def day_count(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def split(self, chunk_days: int) -> list[DateRange]:
        """Split into consecutive ranges of `chunk_days` days; the last may be shorter."""
        if chunk_days < 1:
            raise ValueError(f"A range cannot be split into parts of {chunk_days} days")
        return [
            DateRange(
                self.first + timedelta(offset),
                self.first + timedelta(min(offset + chunk_days, self.day_count) - 1),
            )
            for offset in range(0, self.day_count, chunk_days)
        ]

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether `date_expr` is within the range."""
        return (
            f"({date_expr} >= DATE'{self.first}' AND {date_expr} <= DATE'{self.last}')"
        )


ALL_DAYS = DateRange()


@dataclass(frozen=True)
class Settings:
    """Input filters and hit thresholds for a run.

    Attributes:
        run_date: Logical date of the run.
        lookback_days: Days before `run_date` to rebuild cohorts for; `None` means all history.
        campaign_filter: Substring a campaign name must contain; empty matches all campaigns.
        purchase_marker: Substring an action type must contain to count as a purchase.
        min_purchases: Minimum purchases within one week for an ad to qualify as a hit.
        min_roas: Minimum return on ad spend required in the same week.
    """

    run_date: date
    lookback_days: int | None = 365
    campaign_filter: str = "testing"
    purchase_marker: str = "purchase"
    min_purchases: int = 10
    min_roas: Decimal = Decimal("1.4")

    def __post_init__(self) -> None:
        if self.lookback_days is not None and self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}"
            )

    @property
    def scan_range(self) -> DateRange:
        """The range of report dates used to build cohorts."""
        if self.lookback_days is None:
            return DateRange(last=self.run_date)
        return DateRange(self.run_date - timedelta(self.lookback_days), self.run_date)

    def past_days(self, num_days: int) -> DateRange:
        """Return the range of `num_days` days ending the day before the run date."""
        return DateRange(
            self.run_date - timedelta(num_days), self.run_date - timedelta(1)
        )


# Default settings for the named queries.
DEFAULTS = Settings(run_date=date(2025, 11, 23))
