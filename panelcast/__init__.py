"""panelcast: keyed hourly time series on Spark.

The package turns raw hourly sensor collections (one row per monitoring site and
hour, delivered by two provider feeds) into curated series, lagged calendar
features, category encodings, exploratory statistics and gradient-boosted
forecasts of PM2.5, with every stage expressed as Spark DataFrame work.

Layout:

* ``sources``    readers and writers with explicit schemas for both feed dialects
* ``functions``  Column helpers: time parsing, calendar and cyclical terms, metrics
* ``operators``  DataFrame -> DataFrame building blocks (ingest, curation, panel
                 windows, encoders, statistics, reports)
* ``models``     distributed histogram boosters, the MLlib booster, persistence
* ``plans``      whole jobs that read tables from a folder and write their results
* ``streaming``  Structured Streaming versions of ingest, features and scoring
"""

__version__ = "0.1.0"
