"""Prediction, forecasting, recommendation and segmentation models."""
