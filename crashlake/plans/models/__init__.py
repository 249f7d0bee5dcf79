"""Severity models: training, hyperparameter search, model registry, experiments and explainability."""
