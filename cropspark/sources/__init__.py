"""Reading and writing tables: Parquet folders, CSV, JSON lines, JDBC and workbooks."""
