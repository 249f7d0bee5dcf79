"""Readers and writers for raw tables, source files, partitioned tables and scratch storage."""
