"""Query plans: named jobs that read the tables under a base folder and return a DataFrame.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the
input tables as ``<name>.parquet``.
"""
