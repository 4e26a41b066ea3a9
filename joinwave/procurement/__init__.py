"""Ready-made jobs for a procurement platform of suppliers, projects, contracts and spend.

Each job takes a SparkSession and the directory containing the platform's Parquet tables. Jobs that
write output also take ``out_dir``. Each job module has a companion ``_sql`` module with DuckDB
reference queries, which the tests use to verify the results.
"""
