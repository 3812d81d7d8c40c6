"""Jobs of the form (spark, table_root, ...) -> DataFrame: loads, reports and monitoring."""
