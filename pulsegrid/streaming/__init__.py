"""Restartable Structured Streaming jobs over the live feed and the prediction logs."""
