"""Jobs over named tables.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` is a
folder holding the input tables as ``<name>.parquet``, and returns a lazy
DataFrame. Jobs that also write side tables put them under the session's
checkpoint folder (see :mod:`tablelab.context`).
"""
