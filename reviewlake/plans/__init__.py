"""The jobs: each pairs a DataFrame function over the stored tables with a job function of
(spark, tables_dir), and many keep a SQL statement of the same answer beside the code."""
