"""Sinks: clustered catalog tables, dated snapshots with retention, a load log, JDBC append."""
