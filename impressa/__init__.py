"""Ad-impression log loading and reporting on Spark.

Finds new landing files, reads CSV, gzip CSV and JSON, converts the text to a
typed 46-column impression table, merges it into the stored table keeping the
newest row per key, and reports records and revenue. See README.md.
"""

__version__ = "0.1.0"
