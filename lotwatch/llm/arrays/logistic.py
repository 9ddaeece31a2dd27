"""Convert classifier margins to scores."""

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
