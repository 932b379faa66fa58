"""Writes: keyed metrics store, ingest ledger, day-partitioned exports, Cassandra."""
