"""Readers and writers: tables, the record stream, landing and dead-letter
zones, the curated table and its catalog entry, the alert outbox and CSV
result folders."""
