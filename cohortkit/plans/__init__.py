"""Ready-made jobs: each takes (spark, tables_folder) and returns a DataFrame."""
