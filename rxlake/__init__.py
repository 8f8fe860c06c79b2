"""rxlake: pharmaceutical sales, therapy-claims, claims-revenue and workforce analytics on Spark.

Every job is a composition of DataFrame operators, so Catalyst plans it and the same
code runs in local mode or on a cluster.  The subpackages are:

* ``functions`` - column expressions (key cleaning, calendar helpers, exact rounding).
* ``operators`` - reusable DataFrame operators (lookups, ranking, quality checks, periods).
* ``plans``     - the four workloads: claims revenue, prescription sales, patient therapy,
  workforce.
* ``sources``   - file loading, staging, full refresh, typed landing and load audit.
* ``streaming`` - incremental and streaming versions of the latest-version, daily-total,
  monthly-count and presence jobs.
"""

__version__ = "0.1.0"
