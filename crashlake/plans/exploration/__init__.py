"""Descriptive statistics for the raw files and the labelled accidents."""
