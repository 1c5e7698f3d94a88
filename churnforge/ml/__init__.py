"""Churn prediction: features, exact train/test splitting, preprocessing, MLlib classifiers and evaluation."""
