"""MLlib models over clean daily facts."""

from coinledger.ml.momentum import (
    held_out_accuracy,
    momentum_features,
    momentum_sign_classifier,
    volatility_clusters,
)

__all__ = ["held_out_accuracy", "momentum_features", "momentum_sign_classifier", "volatility_clusters"]
