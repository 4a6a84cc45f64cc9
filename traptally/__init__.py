"""traptally: Spark jobs for crowdsourced camera-trap classification exports.

The package cleans, deduplicates and pseudonymises classification logs,
flattens their nested JSON answers with versioned workflow definitions,
decides consensus labels per photo, tabulates vote matrices and measures
volunteer engagement. Every operator is a ``DataFrame -> DataFrame``
function built from Spark built-ins, so the same code runs on a laptop or
a cluster.

Layout:

* ``sources``   -- table readers with explicit schemas, file writers, ingest.
* ``functions`` -- reusable column expressions (JSON fields, versions, slugs).
* ``operators`` -- composable DataFrame operators (scope, dedup, flatten,
  consensus, plurality, matrices, statistics, sessions, activity).
* ``plans``     -- the named jobs: each takes ``(spark, data_dir)`` and
  returns the result DataFrame.
* ``streaming`` -- Structured Streaming versions of the ingest, dedup,
  hourly, session and consensus jobs.
"""

__version__ = "0.1.0"
