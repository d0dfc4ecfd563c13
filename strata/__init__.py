"""strata: a layered, month-partitioned trip warehouse built on Spark.

Raw monthly trip files land in a *bronze* table with normalized column names
and lineage; a *silver* job types, filters, deduplicates and quality-gates
each month; a *gold* job publishes revenue and duration-percentile rollups per
pickup zone and month. The same rollups exist as Spark SQL marts with data
assertions, and a set of audit and analytics reports runs over the layers.

Subpackages:

* ``strata.functions`` - column expressions (names, months, money, durations,
  safe casts) shared by every job.
* ``strata.operators`` - DataFrame-in, DataFrame-out transforms: conforming,
  quality checks, rollups, audits, sketches, models and commit-log reports.
* ``strata.sources`` - reading raw files and month-partitioned tables, and the
  sinks that write them idempotently.
* ``strata.plans`` - the layer jobs and the report jobs that read a folder of
  source tables.
* ``strata.streaming`` - Structured Streaming versions of ingest,
  deduplication and running aggregates.
"""

__version__ = "0.1.0"
