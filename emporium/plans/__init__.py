"""Jobs over a folder of shop tables.

Each job takes a session and the folder holding the tables (one Parquet file
per table), reads what it needs with the declared schemas and returns the
result as a DataFrame. Jobs that publish results write them to a new snapshot
folder first. SQL constants beside the jobs state the same results in plain
SQL over views named like the tables; the tests run them with DuckDB.
"""
