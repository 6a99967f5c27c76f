"""The dimensions of the signals being classified."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SignalShape:
    """A signal has `width` samples and belongs to one of the classes 0 to `n_classes` - 1."""

    width: int
    n_classes: int

    @property
    def classes(self) -> range:
        return range(self.n_classes)


HEARTBEAT = SignalShape(width=187, n_classes=5)
