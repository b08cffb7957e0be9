"""vendalake: Spark-native analytics for checkout-platform sales events.

Raw webhook deliveries from four checkout platforms (kirvano, hubla, braip,
cakto) are authenticated, quarantined or normalised into one partitioned
event table. Dashboard figures, library statistics, extracts, backups and
retention run as DataFrame jobs over that table.

Sub-packages:

* ``functions``  – column expressions shared by all jobs (taxonomy, scopes,
  money parsing and display, JSON access, HMAC).
* ``sources``    – readers and writers (deliveries, event table, JDBC, CSV,
  per-platform datasets, snapshots, retention, compaction).
* ``operators``  – DataFrame -> DataFrame transformations and aggregations.
* ``plans``      – multi-step jobs (ingest, dashboard report, export bundles)
  and table-folder runners taking ``(spark, tables_dir)``.
* ``streaming``  – Structured Streaming versions of ingest and the KPIs.
"""

__version__ = "0.1.0"
