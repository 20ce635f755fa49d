"""churnlake: employee-churn analytics on Spark.

The package validates and joins HR tables, derives model features, trains and
evaluates a boosted-tree churn classifier, scores employees in bulk or as
requests arrive, and turns the prediction log into KPIs, rankings,
distributions and insights.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.

Layout:

* ``sources``   - table schemas, readers, lake writers with atomic publish.
* ``functions`` - column expressions: lookups, scorecard, bands, JSON checks.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs that read tables and return results.
* ``streaming`` - Structured Streaming versions of scoring and monitoring.
"""

__version__ = "0.1.0"
