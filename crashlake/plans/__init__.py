"""Batch jobs, organised into one package per domain."""
