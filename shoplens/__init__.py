"""Retail customer analytics on Spark.

Cleans raw customer, product and order exports (every column a nullable
string) into typed tables and computes RFM segments, cohort retention,
category and product revenue, churn-risk lists and headline KPIs.  Every
operator is a DataFrame-to-DataFrame function, so the same code runs on a
laptop session and on a cluster.

Layout:

* ``functions``  column expressions: missing-value tokens, date and number
  parsing, title case, exact rounding.
* ``sources``    readers and writers: raw tables, CSV exports, stored tables,
  SQL over the clean tables.
* ``operators``  cleaning steps, joins, aggregations, RFM scoring, cohorts,
  churn, KPIs, defect injection and cleaning audits.
* ``plans``      whole jobs over a folder of raw tables, one function per
  report table or job, each taking ``(spark, folder)``.
* ``streaming``  Structured Streaming intake and continuously refreshed
  aggregates.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
