"""Train, compare and serve classifiers for fixed-length signals on Apache Spark."""

from pulsegrid.shape import HEARTBEAT, SignalShape

__all__ = ["HEARTBEAT", "SignalShape"]
