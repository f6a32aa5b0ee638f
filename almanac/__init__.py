"""almanac: dated archives of typed, timestamped records, built as Spark jobs.

The library counts published records per year, month, week or day, lists them by
date or title, renders archive links, routes archive URLs back to the records they
name, and keeps archive counts current through incremental refresh and Structured
Streaming.  Every operator is a function from DataFrame to DataFrame made of
built-in Spark expressions, so Catalyst sees through the whole plan.
"""

from almanac.settings import Settings

__all__ = ["Settings"]
