"""Scoring and forecasting models for members and products."""
