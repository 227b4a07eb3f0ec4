"""Database-fleet analytics on Spark.

The package turns periodic inventory snapshots of managed databases, their
engine-version catalogs and the cloud bill into curated views and report
tables: version currency, end-of-support exposure, security posture, backup
coverage, pending maintenance, tags and spend.

Layers:

* ``fleetlens.functions`` - column expressions (classifiers, version keys,
  cost categories); they stay inside Spark's generated code.
* ``fleetlens.operators`` - DataFrame -> DataFrame building blocks (version
  ranking, cluster membership, latest snapshots, cost lines, rollups).
* ``fleetlens.plans`` - report and view jobs: ``job(spark, root, **params)``
  reads the input tables under ``root`` and returns a DataFrame.
* ``fleetlens.sources`` - readers and writers for delivered files
  (JSON snapshots, maintenance responses, billing).
* ``fleetlens.streaming`` - continuous ingestion of inventory files.
"""

from datetime import date

#: Reporting date used when a job is not given ``as_of``.  It is the day after
#: the last collection day of the sample fleet the tests run on; production
#: callers pass ``as_of`` explicitly.
DEFAULT_AS_OF = date(2024, 12, 1)

__all__ = ["DEFAULT_AS_OF"]
