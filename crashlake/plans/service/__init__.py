"""Batch jobs for the scoring service's requests, prediction log and access log."""
