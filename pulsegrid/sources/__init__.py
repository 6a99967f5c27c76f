"""Data sources and sinks: tables, CSV folders, live feeds and the model store."""
