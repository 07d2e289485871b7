"""City sensor, retail order and people-record analytics on Spark.

The package is organised by role:

* ``functions``  - column expressions (cleaning, time parts, bands, money).
* ``sources``    - declared schemas, table readers and writers.
* ``operators``  - DataFrame-to-DataFrame building blocks (lookups, keys,
  dimensions, facts, order loads, reports, checks, features, models).
* ``streaming``  - enrichment and windowed views that run on batch and
  streaming input alike, plus checkpointed landing of topic streams.
* ``plans``      - complete jobs and reports that read a folder of tables and
  return a DataFrame; each is a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
