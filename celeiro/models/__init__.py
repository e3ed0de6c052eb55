"""Prediction and clustering models. Every prediction is scored on held-out data against a naive baseline."""
