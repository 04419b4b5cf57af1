"""strata: layered (bronze, silver, gold) retail order pipelines on Apache Spark.

The package is organised by what a data team touches:

* ``strata.sources``   - declared schemas and readers for the raw landing tables
  (Parquet or CSV), plus the bronze audit columns.
* ``strata.functions`` - column expressions: strict date parsing, text
  standardisation, exact money sums.
* ``strata.operators`` - pure ``DataFrame -> DataFrame`` building blocks:
  dedup, enrichment, validation, insert-only merge, aggregates, windows,
  sketches, market baskets, history, audits and models.
* ``strata.plans``     - the jobs: bronze load, silver build, daily batch loads,
  gold refresh and the report queries, each a function of a session and a
  folder of raw tables.
* ``strata.streaming`` - the daily files as a Structured Streaming file source.
"""

__version__ = "0.1.0"
