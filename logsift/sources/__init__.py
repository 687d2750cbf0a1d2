"""Readers and writers: stored tables, log text, CSV, manifests and JDBC."""
