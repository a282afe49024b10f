"""Bound reports: operators applied to a warehouse folder with business parameters.

Every public function here takes ``(spark, base_dir)`` and returns a
DataFrame; ``base_dir`` holds one Parquet folder per warehouse table.
"""
