"""Launch-cohort analytics for advertising reports, on Spark.

The library loads raw ad reports into a keyed daily table, groups ads into cohorts by week of
first spend, and tracks each ad through its first four weeks to identify hits.
"""

from launchlens.settings import DateRange, Settings

__all__ = ["DateRange", "Settings"]
