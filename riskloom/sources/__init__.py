"""Sources and sinks: Parquet tables, delimited exports, workbooks, inventories, result tables."""
