"""Settings shared by all fits in a training job."""

from dataclasses import asdict, dataclass

from pulsegrid.operators.splits import DEFAULT_SEED, N_FOLDS, TEST_FRACTION, TRAIN_RATIO
from pulsegrid.shape import HEARTBEAT, SignalShape


@dataclass(frozen=True)
class TrainingSettings:
    """Training job configuration, excluding the tuned hyperparameters.

    Attributes:
        shape: The signal length and number of classes.
        hidden_units: The size of the network's single hidden layer.
        seed: The random seed for the splits and the network's initial weights.
        test_share: The fraction of beats reserved for comparing the tuned models.
        train_ratio: The fraction of the remaining beats used for training in hold-out tuning.
        n_folds: The number of cross-validation folds.
        tolerance: MLlib's convergence tolerance, for both candidate and final models.
        svm_tolerance: The relative optimality gap at which an SVM hyperplane has converged.
        shared_from_bytes: The dataset size, as doubles, at which a family's fits start sharing
            passes. Below it, launch overhead dominates each pass, and MLlib's overhead is lower.
        max_concurrent_fits: The maximum number of concurrent MLlib fits.
        cache_bytes_per_core: The executor memory budget per core for those fits. MLlib caches a
            copy of the data per fit, so a dataset that fills it is fitted one model at a time.
    """

    shape: SignalShape = HEARTBEAT
    hidden_units: int = 8
    seed: int = DEFAULT_SEED
    test_share: float = TEST_FRACTION
    train_ratio: float = TRAIN_RATIO
    n_folds: int = N_FOLDS
    tolerance: float = 1e-6
    svm_tolerance: float = 1e-3
    shared_from_bytes: int = 32 * 2**20
    max_concurrent_fits: int = 10
    cache_bytes_per_core: int = 512 * 2**20

    def __post_init__(self):
        for name in ("test_share", "train_ratio"):
            if not 0 < getattr(self, name) < 1:
                raise ValueError(f"{name} must lie strictly between 0 and 1.")
        if self.n_folds < 2:
            raise ValueError("n_folds must be at least 2.")

    @property
    def decisive(self) -> dict[str, object]:
        """The settings that affect results, excluding those that only control resource usage."""
        resource_fields = (
            "shared_from_bytes",
            "max_concurrent_fits",
            "cache_bytes_per_core",
        )
        return {
            name: value
            for name, value in asdict(self).items()
            if name not in resource_fields
        }

    @property
    def layers(self) -> tuple[int, int, int]:
        """The network's input, hidden and output layer sizes."""
        return self.shape.width, self.hidden_units, self.shape.n_classes


DEFAULT_SETTINGS = TrainingSettings()
