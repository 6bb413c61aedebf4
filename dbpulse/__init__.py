"""dbpulse: database-telemetry analytics on Spark.

Raw snapshots of database status, sessions, transactions, locks, statement
digests, I/O, buffer pools, settings, host samples and collector health are
landed as typed tables; everything else (counter deltas, per-second rates,
minute trends, rankings, blocking trees, drift, health and risk roll-ups) is
computed at query time with DataFrames partitioned by monitored target.
"""

__all__ = ["session", "jobs"]
