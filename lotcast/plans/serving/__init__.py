"""Inference with saved models for requests, planners' what-if scenarios and the half-hourly forecast run."""
