"""Table operators: plain functions ``op(df, ...) -> DataFrame`` built from native Spark
expressions, grouped by kind (columns, filters, combine, reshape, nested, values,
quality, windows, ordering, conform, linkage)."""
