"""ridepulse: ride-hailing operations analytics on Spark DataFrames.

Reports over trips, cities, passenger summaries and targets: fares and revenue
growth, seasonal and weekend demand, ratings, new and repeat passengers, city
rankings and performance against targets, plus data-quality checks, sketches,
streaming ingestion and a trip-target forecast.

Sub-packages:

- ``sources``: table schemas, validated reads, namespaced star loading, report sinks.
- ``functions``: ``Column`` helpers (exact ratios, half-up rounding, text formats, calendar).
- ``operators``: table helpers (bounded lookups, dense-rank ends, shares, folds).
- ``plans``: the reports and jobs, each a function from DataFrames to a DataFrame.
- ``streaming``: Structured Streaming ingestion and running totals.
"""

__version__ = "0.1.0"
