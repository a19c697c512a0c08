"""Order, cohort and experiment analytics as Spark DataFrame operators.

The package is organised by concern:

* ``sources``   - readers for the order tables, raw landing exports and the
  JSON-lines order feed, plus Parquet/CSV writers.
* ``functions`` - column expressions (time parsing, order keys, rounding,
  the Student t tail used by the Welch test).
* ``operators`` - reusable DataFrame operators: joins, data-quality checks,
  grouped statistics, exact distributed quantiles, global ordering and the
  skew-safe "previous event" operator.
* ``plans``     - the analysis itself: audience, joined orders, customer-month
  metrics, cohorts and the A/B readout.
* ``streaming`` - the continuous, restartable order-feed ingest.
* ``jobs``      - one function per job taking ``(spark, tables_dir)`` that reads
  the tables, runs a plan and writes its hand-off tables.
"""

__version__ = "0.1.0"
