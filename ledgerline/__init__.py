"""ledgerline: a Spark-native pipeline for streams of card and account transactions.

It lands CSV transaction files, cleans them into typed tables, counts each
customer's transactions per hour as a fraud signal (as live totals and as
watermarked windows), and backs the tables up to a standby site that can take
over without losing or double-counting rows.

Subpackages:

* ``functions`` - column expressions (strict time parsing, number parsing, labels)
* ``operators`` - DataFrame -> DataFrame transforms shared by batch and streaming jobs
* ``sources``   - scans and sinks: CSV lines, JSON records, landing exports, file listings
* ``streaming`` - versioned Parquet tables and the restart-safe layer streams
* ``recovery``  - backup of a main site to its standby, and failover
* ``plans``     - ready-made jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
