"""Spark jobs. Each reads a study directory, applies operators, writes its outputs and returns its main table.

Every job takes ``(spark, data_dir)``. Jobs that write output also take ``out_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""
