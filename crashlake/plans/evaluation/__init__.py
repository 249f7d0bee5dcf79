"""Model-agnostic score evaluation: thresholds, metrics, drift and fairness."""
