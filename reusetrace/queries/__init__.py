"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The companion ``<module>_sql`` modules define the exact expected results in DuckDB SQL for tests.
"""
