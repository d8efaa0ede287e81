"""The named jobs; each ``run_<name>(spark, tables_dir)`` returns its result as a DataFrame."""
