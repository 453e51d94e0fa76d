"""Named jobs: each is a callable of ``(spark, data_dir)`` returning a DataFrame."""
