"""Predefined jobs that wire input tables, operators and outputs together.

Every job takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables, and returns a
DataFrame. Jobs that write output also take ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
