"""tillwise: retail star-schema analytics on Spark.

The library loads point-of-sale sale lines and their product, store and
customer master tables, cleans them, and computes warehouse reports,
data-quality checks, customer analytics (RFM, cohorts, baskets, cross-sell)
and chart-ready aggregates. Every operator is a DataFrame-to-DataFrame
transformation built from Spark's own relational operators, so Catalyst plans
it and the work spreads over the cluster.

Layout:

* ``tillwise.sources``   - declared schemas, table readers, CSV export,
  warehouse loads (insert-if-absent), JDBC load.
* ``tillwise.functions`` - column expressions: exact decimal rounding,
  banding, calendar parts, report text, size-checked broadcast.
* ``tillwise.operators`` - the operators: cleaning, quality checks,
  quantiles, row features, entity roll-ups, reports, summaries, customer
  analytics, co-occurrence and chart aggregates.
* ``tillwise.plans``     - one job per report or table, each taking a
  ``SparkSession`` and the folder holding the raw tables.
* ``tillwise.streaming`` - incremental fact loading and monthly trend from
  a stream of sale lines.
"""

__version__ = "0.1.0"
