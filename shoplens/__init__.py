"""shoplens: online-shop analytics as composable Spark DataFrame jobs.

The package turns raw shop exports (orders, order items, products, users,
web events, inventory units and ad spend) into the daily profit and loss,
web sessions and funnels, campaign attribution, customer value and RFM
segments, cohort retention, product margins, stock forecasts and data-quality
reports that an e-commerce analytics team publishes every night.

Every analytical step is a function from DataFrames to a DataFrame built from
Spark's own relational operators, so Catalyst plans it and the work scales out
with the cluster.  Subpackages:

* ``sources``   declared schemas, readers, staging and table writers
* ``functions`` column helpers: exact money sums, rounding, safe ratios
* ``operators`` the analytical models, quality checks and reports
* ``plans``     end-to-end jobs that read a folder of raw tables
* ``streaming`` incremental versions that keep tables current as rows arrive
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
