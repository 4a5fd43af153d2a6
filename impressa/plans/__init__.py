"""End-to-end jobs over a folder of tables.

Each job takes a session and the folder holding the landing listing
(`landing_objects`), the staged landing text (`raw_impressions`), the stored
table (`ad_data`) and the ledger (`processed_files`), as Parquet, and returns
a DataFrame.
"""
