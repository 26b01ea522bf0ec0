"""Entry points that run each job and report on a directory of exported tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write use a
new scratch directory under ``spark.checkpoint.dir``, then read their output back and return it.
"""
