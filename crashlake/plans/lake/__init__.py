"""Medallion pipeline from the yearly accident files through Bronze, Silver and the quality gate to the Gold star schema."""
