"""Reports and jobs. Each job is a function of ``(spark, root)`` reading a snapshot folder."""
