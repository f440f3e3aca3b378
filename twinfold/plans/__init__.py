"""End-to-end jobs that read from input paths and return results.

Most take ``(spark, data_dir)``, where ``data_dir`` contains the Parquet tables described in
``twinfold.sources.tables``. Jobs that write output also accept an output path, which defaults to
a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is an unoptimized DuckDB SQL reference implementation of the corresponding
job module. The tests compare their results.
"""
