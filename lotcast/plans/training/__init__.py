"""Train, save and evaluate the forecasting models."""
