"""Ready-made jobs, each a function ``job(spark, data_dir) -> DataFrame`` over a folder
holding one ``<name>.parquet`` per table: ``plates``, ``metrics``, ``people``,
``extracts``, ``filings`` and ``sales``."""
