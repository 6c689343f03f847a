"""partwise: batch and streaming ETL for partitioned HR warehouse tables on Spark.

The package loads landing Parquet files into catalog tables, manages their
partitions, cleans and bands person records, computes salary statistics and
reports, publishes results as partitioned tables and checks what it wrote.
Everything runs as Spark DataFrame, SQL and catalog operations, so the work
is partitioned and shuffled by Spark and scales with the cluster.

Sub-packages:

* ``functions`` - column expressions (amounts, bands, text rules).
* ``operators`` - DataFrame -> DataFrame transforms (cleaning, aggregates,
  profiles, approximate statistics, checks).
* ``sources``   - reading landing files, catalog tables and partitions, CSV.
* ``plans``     - end-to-end jobs that read, transform and publish.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
* ``runs``      - each job bound to a folder of the HR tables.
"""

__version__ = "0.1.0"
