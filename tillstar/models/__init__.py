"""Forecasting, segmentation and prediction models trained on the star schema."""
