"""Named jobs taking ``(spark, data_dir)``; DuckDB statements of some results sit beside them as ``.sql`` files."""
