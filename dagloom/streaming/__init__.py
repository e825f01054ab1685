"""Structured Streaming jobs that incrementally update stored tables.

Every job takes ``(spark, data_dir, output_dir, files_per_batch)``, processes the files that have
arrived since its last run, and returns its table. To resume after a stop or run on a schedule, call
it again with the same ``output_dir``.

The jobs use no watermarks, because late data must not be dropped and duplicates can arrive at any time.
Keys and counters are kept off-heap in the RocksDB state store; script text is kept only in the stored tables.
"""
