"""Readers and writers for CSV, JSON, input tables and tables persisted by jobs."""
