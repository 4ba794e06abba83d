"""Validate, store and export the labelled slots of sites with a gate counter."""
