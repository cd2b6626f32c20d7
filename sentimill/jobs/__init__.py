"""Every report bound to a folder of Parquet tables as
``fn(spark, data_dir) -> DataFrame``, with DuckDB statements (``*_SQL``)
that state the exact ones."""
