"""Jobs: each reads the input tables of a data folder, runs operators and
writes or returns the result.  Every job takes ``(spark, data_dir)``."""
