"""Spark-native analytics for an online shop.

The package turns the shop's stored tables (catalog, orders, users) and its raw
logs (catalog uploads, order requests, escrow actions, user-service calls and
the exported payment ledger) into DataFrames: statistics for the owner,
validated imports and orders, the escrow state of every order, and account
processing. Every operator takes and returns DataFrames; nothing is collected
to the Spark driver except scalars such as a current maximum id.

Sub-packages:

* ``sources``   -- declared table schemas, readers and snapshot writers
* ``functions``  -- column-level helpers (CSV fields, prices, ids, addresses, email)
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- jobs that read the tables from a folder and run operators
* ``streaming``  -- Structured Streaming versions of the escrow, intake,
  catalog and login jobs
"""

__version__ = "0.1.0"
