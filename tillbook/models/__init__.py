"""Baselines, forecasts and other models trained on historical sales."""
