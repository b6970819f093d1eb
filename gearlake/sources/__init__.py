"""Readers and writers: input tables, fetched pages, URL queues, listing JSON files and JDBC."""
