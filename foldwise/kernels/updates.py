"""SGD, Adam and RMSprop update rules. They update the weights in place and may overwrite the gradient.

``factors`` returns the step size and epsilon that ``apply`` needs, vectorized over arrays of steps. ``steps`` counts
from the start of training, and ``momentum_steps`` from the last reset of the first moment.
Moving averages are stored as exponentially decayed sums, with their constant factors folded into those two values.
``retention`` is the fraction of the second moment that remains after a step with zero gradient.
"""

import numpy as np

# Decay rates of the Adam and RMSprop moving averages, and the term that prevents division by zero.
ADAM_DECAYS = (0.9, 0.999)
RMSPROP_DECAY = 0.9
EPSILON = 1e-7


class Sgd:
    retention = 1.0

    @staticmethod
    def factors(learning_rate, steps, momentum_steps):
        return learning_rate * np.ones_like(steps), np.zeros_like(steps)

    @staticmethod
    def apply(weights, gradient, first_moment, second_moment, step_size, epsilon):
        gradient *= step_size
        weights -= gradient


class Adam:
    """Adam (Kingma and Ba, 2015), with ``EPSILON`` added to the square root of the bias-corrected second moment."""

    retention = ADAM_DECAYS[1]

    @staticmethod
    def factors(learning_rate, steps, momentum_steps):
        m_scale, v_scale = (
            (1 - decay) / (1 - decay**t)
            for decay, t in zip(ADAM_DECAYS, (momentum_steps, steps))
        )
        return learning_rate * m_scale / np.sqrt(v_scale), EPSILON / np.sqrt(v_scale)

    @staticmethod
    def apply(weights, gradient, first_moment, second_moment, step_size, epsilon):
        first_moment *= ADAM_DECAYS[0]
        first_moment += gradient
        gradient *= gradient
        second_moment *= ADAM_DECAYS[1]
        second_moment += gradient
        np.sqrt(second_moment, out=gradient)
        gradient += epsilon
        np.divide(first_moment, gradient, out=gradient)
        gradient *= step_size
        weights -= gradient


class RmsProp:
    """RMSprop, with ``EPSILON`` added inside the square root."""

    retention = RMSPROP_DECAY

    @staticmethod
    def factors(learning_rate, steps, momentum_steps):
        v_scale = np.full(np.shape(steps), 1 - RMSPROP_DECAY)
        return learning_rate / np.sqrt(v_scale), EPSILON / v_scale

    @staticmethod
    def apply(weights, gradient, first_moment, second_moment, step_size, epsilon):
        second_moment *= RMSPROP_DECAY
        second_moment += gradient * gradient
        weights -= step_size * gradient / np.sqrt(second_moment + epsilon)


OPTIMIZER_CLASSES = {"SGD": Sgd, "Adam": Adam, "RMSprop": RmsProp}


class GradientDescent:
    """Applies optimizer steps to one double-precision weight vector, using gradients supplied by the caller."""

    def __init__(self, weights: np.ndarray, optimizer: str, learning_rate: float):
        if optimizer not in OPTIMIZER_CLASSES:
            raise ValueError(
                f"optimizer must be one of {tuple(OPTIMIZER_CLASSES)}, got {optimizer!r}"
            )
        self.weights = np.array(weights, np.float64)
        self.update = OPTIMIZER_CLASSES[optimizer]
        self.rate = learning_rate
        self.steps = 0
        self.averages = np.zeros((2, *self.weights.shape))

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        factors = self.update.factors(self.rate, self.steps, self.steps)
        self.update.apply(self.weights, gradient.copy(), *self.averages, *factors)
