"""Preconditioning feature transforms that let a fit converge in fewer passes over the data.

A model of `basis @ (x - mean)` is equivalent to a model of x with different first-layer weights and
the same loss. A fit can therefore run in a better-conditioned space and be mapped back afterwards.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.expressions import double_array_literal
from pulsegrid.functions.inference import Classifier, change_basis

# Components with less than this fraction of the mean variance are mostly noise. They are kept, but
# not scaled up to unit variance.
_DAMPING = 0.01


@dataclass(frozen=True, eq=False)
class Moments:
    """Count, mean and scatter matrix of a set of signals."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def pool(cls, subsets: Sequence["Moments"]) -> "Moments":
        """Combine per-subset moments into the moments of all signals."""
        counts = np.array([subset.n for subset in subsets])
        offsets = np.array([subset.mean - subsets[0].mean for subset in subsets])
        mean_offset = counts @ offsets / counts.sum()
        between_scatter = (offsets - mean_offset).T * counts @ (offsets - mean_offset)
        within_scatter = sum(subset.scatter for subset in subsets)
        return cls(
            int(counts.sum()),
            subsets[0].mean + mean_offset,
            within_scatter + between_scatter,
        )

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.n - 1, 1)

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(self.covariance.diagonal())


@dataclass(frozen=True, eq=False)
class FeatureTransform:
    """Affine transform of a signal x to `basis @ (x - mean)`. Constant features are zeroed out."""

    mean: np.ndarray
    basis: np.ndarray

    def of(self, features: Column) -> Column:
        """Return the transformed signal as an MLlib vector. A diagonal basis runs in the JVM."""
        if np.count_nonzero(self.basis) > np.count_nonzero(self.basis.diagonal()):
            return array_to_vector(change_basis(features, self.mean, self.basis))
        mean = double_array_literal(self.mean)
        scale = double_array_literal(self.basis.diagonal())
        return array_to_vector(
            F.transform(features, lambda x, j: (x - mean[j]) * scale[j])
        )

    def restore(self, model: Classifier) -> Classifier:
        """Convert a model fitted on transformed features to an equivalent one on raw features."""
        if model.has_hidden_layer:
            weights, bias = self._restore_layer(model.hidden_weights, model.hidden_bias)
            return replace(model, hidden_weights=weights, hidden_bias=bias)
        weights, bias = self._restore_layer(model.weights, model.bias)
        return replace(model, weights=weights, bias=bias)

    def _restore_layer(
        self, weights: np.ndarray, bias: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        restored_weights = weights @ self.basis
        return restored_weights, bias - restored_weights @ self.mean


def build_standardising_transform(moments: Moments) -> FeatureTransform:
    """Build a transform that gives each feature mean 0 and standard deviation 1."""
    return FeatureTransform(moments.mean, np.diag(_safe_reciprocal(moments.deviation)))


def centred(moments: Moments) -> FeatureTransform:
    """Build a transform that gives each feature mean 0 and a standard deviation of at most 1.

    This keeps a network's sigmoids from saturating, and avoids MLlib's slower sparse arithmetic in
    logistic fits. Penalties are unchanged, since MLlib applies them to standardised features.
    """
    return FeatureTransform(
        moments.mean, np.diag(_capped_reciprocal(moments.deviation))
    )


def decorrelated(moments: Moments) -> FeatureTransform:
    """Build a `centred` transform with approximate whitening. Use it only for unpenalised fits.

    Neighbouring samples of a signal are highly correlated, which otherwise makes the problem
    ill-conditioned and slows convergence.
    """
    scale = _capped_reciprocal(moments.deviation)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.covariance * np.outer(scale, scale)
    )
    damping = _DAMPING * eigenvalues.mean() if scale.any() else 1.0
    whitening = eigenvectors / np.sqrt(np.abs(eigenvalues) + damping) @ eigenvectors.T
    return FeatureTransform(moments.mean, whitening * (scale[:, None] > 0) * scale)


def rescale_to_unit_variance(
    transform: FeatureTransform, moments: Moments
) -> FeatureTransform:
    """Rescale each output of `transform` to unit variance, as MLlib's logistic regression does."""
    variances = np.vecdot(transform.basis @ moments.covariance, transform.basis)
    scale = _safe_reciprocal(np.sqrt(np.abs(variances)))
    return FeatureTransform(transform.mean, scale[:, None] * transform.basis)


def _safe_reciprocal(std: np.ndarray) -> np.ndarray:
    return 1 / np.where(std > 0, std, np.inf)


def _capped_reciprocal(std: np.ndarray) -> np.ndarray:
    return np.minimum(_safe_reciprocal(std), 1)
