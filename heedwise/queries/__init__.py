"""Predefined queries over a directory of input tables. Each query is a function of ``(spark, data_dir)``.

Queries run on full tables with the default settings. Those that also write files accept an ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""
