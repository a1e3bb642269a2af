"""Named jobs over a folder of tables.

Each job takes a Spark session and the folder that holds the input tables as
``<name>.parquet`` and returns the result as a DataFrame.  Jobs that write
(reports, archives, models, experiment tables) write under the session's
shared folder (``spark.checkpoint.dir``).
"""
