"""Forecasting, prediction and scoring models trained on sales history."""
