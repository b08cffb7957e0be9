"""Readers and writers: deliveries, the event table, databases, exports and snapshots."""
