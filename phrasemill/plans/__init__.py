"""End-to-end jobs and reports.

A *query* is a function of ``(spark, tables)`` that reads the Parquet tables in the ``tables`` folder and returns a
DataFrame. Queries that save artifacts, such as a vocabulary or a model, also take an ``output`` folder, which
defaults to the shared scratch space. The ``run_*`` functions read delivered files instead.
"""
