"""Complete jobs and reports.

Every public function here takes ``(spark, data_dir)``, where ``data_dir`` is
the folder holding the source tables as ``<name>.parquet``, and returns a
DataFrame.  Module-level ``*_SQL`` constants state the same results in plain
SQL over views named after the source tables; the tests compare the two.
"""
