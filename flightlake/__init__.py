"""flightlake: incident-record analytics on Spark.

The library turns raw delivered extracts of safety-incident records into a
typed, de-duplicated event table, models that table as a star schema, and
answers reporting, profiling and exploratory questions over it. Everything is
expressed as DataFrame transformations so that Catalyst plans the work and it
scales with the cluster.

Sub-packages:

- ``functions``: ``Column -> Column`` rules (trimming, token normalisation,
  number and date parsing, exact rounding, calendar labels).
- ``operators``: generic ``DataFrame -> DataFrame`` building blocks
  (filters, frequency tables, box statistics, trends, correlation, surrogate
  keys, null-safe lookups, integrity checks, profiles, sketches).
- ``sources``: reading extracts (CSV or Parquet) and writing tables.
- ``plans``: the aviation domain: cleaning, the star build, reports, analyses
  and the full refresh.
- ``streaming``: the incremental version of the cleaning job.
"""

__version__ = "0.1.0"
