"""Batch jobs that persist their results.

Every job takes ``(spark, data_dir, output_dir)`` and returns its main result, read back from the
output. If ``output_dir`` is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.
An interrupted job can safely be rerun with the same arguments.
"""
