"""Named jobs.  Each takes ``(spark, root)``, where ``root`` is the folder
holding the landed tables, and returns a DataFrame."""
