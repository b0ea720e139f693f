"""Default experiment settings: seed, split ratios, model configurations, training schedules and search grids."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

SEED = 42
TRAIN_SHARE = 0.6
VALIDATION_SHARE = 0.2
HOLDOUT_SHARE = 0.2
# Added to every standard deviation to avoid division by zero for constant features.
SCALE_FLOOR = 1e-8

# Values of k for kNN: the default, the grid search candidates and the hold-out sweep candidates.
NEIGHBOURS = 5
SEARCH_KS = (1, 3, 5, 7, 9, 11, 15)
SWEEP_KS = (1, 3, 5, 7, 9, 11, 15, 30, 100, 500)

# Number of top-ranked configurations that a search reports.
TOP_N_TRIALS = 10

# Grid search values for each model family. The last parameter varies fastest.
OPTIMIZERS = ("SGD", "Adam", "RMSprop")
SEARCH_SPACE = {
    "NN": {
        "hidden": ((16,), (32,), (64,), (64, 32), (128, 64)),
        "lr": (1e-2, 1e-3, 1e-4),
        "l2": (0.0, 1e-4, 1e-3),
        "batch": (16, 32, 64),
    },
    "Linear": {"lr": (1e-1, 1e-2, 1e-3, 1e-4), "optimizer": OPTIMIZERS},
    "kNN": {"k": SEARCH_KS},
}

CONFIG_COLUMNS = "config_no int, model string, hidden string, lr double, l2 double, batch int, optimizer string, k int"


@dataclass(frozen=True)
class Config:
    """A model family ('NN', 'Linear', 'SVM' or 'kNN') with its hyperparameters.

    ``hidden`` lists the ReLU layer widths, and ``l2`` is the L2 regularization factor for their kernels.
    """

    model: str
    hidden: tuple[int, ...] = ()
    lr: float = 1e-3
    l2: float = 0.0
    batch: int = 32
    optimizer: str = "Adam"
    k: int = NEIGHBOURS
    config_no: int = 1

    def __post_init__(self):
        if self.model not in ("NN", "Linear", "SVM", "kNN"):
            raise ValueError(f"unknown model family {self.model!r}")
        if self.optimizer not in OPTIMIZERS:
            raise ValueError(
                f"optimizer must be one of {OPTIMIZERS}, got {self.optimizer!r}"
            )
        if bool(self.hidden) != (self.model == "NN"):
            raise ValueError(
                "a network needs hidden layers, and no other family has them"
            )
        if min(self.batch, self.k, *self.hidden) < 1:
            raise ValueError("batch, k and layer widths must be at least 1")
        if self.lr <= 0 or self.l2 < 0:
            raise ValueError("lr must be positive, and l2 not negative")

    def record(self) -> dict:
        """Return the configuration as a ``CONFIG_COLUMNS`` row, omitting parameters not tuned for its family."""
        values = vars(self) | {"hidden": ",".join(map(str, self.hidden))}
        return {
            name: values[name]
            for name in ("config_no", "model", *SEARCH_SPACE.get(self.model, ()))
        }


@dataclass(frozen=True)
class Schedule:
    """Train for at most ``epochs``, stopping early if ``monitor`` has not improved for ``patience`` epochs."""

    epochs: int
    patience: int
    monitor: str = "val_loss"

    def __post_init__(self):
        if self.monitor not in ("loss", "val_loss"):
            raise ValueError(
                f"monitor must be 'loss' or 'val_loss', got {self.monitor!r}"
            )
        if min(self.epochs, self.patience) < 1:
            raise ValueError("epochs and patience must be at least 1")


@dataclass(frozen=True)
class Layout:
    """Positions of the feature and target fields in a CSV line. Positions are 1-based, and the id is field 1."""

    features: Sequence[int]
    targets: Sequence[int]

    @classmethod
    def parse(cls, spec: str) -> "Layout":
        """Parse a ``features:targets`` specification, such as ``2-6,9:14,15``."""

        def parse_positions(range_spec: str) -> list[int]:
            ranges = (part.split("-") for part in range_spec.split(","))
            return [
                position
                for bounds in ranges
                for position in range(int(bounds[0]), int(bounds[-1]) + 1)
            ]

        features, targets = spec.split(":")
        return cls(parse_positions(features), parse_positions(targets))


def expand_grid(search_space: dict[str, dict[str, tuple]]) -> tuple[Config, ...]:
    """Return every hyperparameter combination for each model family, numbered from 1."""
    configs = [
        Config(model, **dict(zip(grid, values)))
        for model, grid in search_space.items()
        for values in product(*grid.values())
    ]
    return tuple(
        replace(config, config_no=config_no)
        for config_no, config in enumerate(configs, 1)
    )


SEARCH_GRID = expand_grid(SEARCH_SPACE)
LAYOUTS = {"5x2": Layout(range(2, 7), (14, 15)), "12x1": Layout(range(2, 14), (17,))}

# The three regressors used in the baseline comparison.
NETWORK_REGRESSOR = Config("NN", hidden=(64, 32), lr=1e-3, l2=1e-4, config_no=1)
LINEAR_REGRESSOR = Config("Linear", lr=1e-2, config_no=2)
KNN_REGRESSOR = Config("kNN", k=NEIGHBOURS, config_no=3)

COMPARISON_SCHEDULE = Schedule(epochs=500, patience=30)
SEARCH_SCHEDULE = Schedule(epochs=300, patience=20)
REFIT_SCHEDULE = Schedule(epochs=1000, patience=30, monitor="loss")

# The three trained classifiers. They train for a fixed number of epochs.
NETWORK_CLASSIFIER = Config("NN", hidden=(8,), batch=16)
LOGISTIC_CLASSIFIER = Config("Linear", batch=16)
SVM_CLASSIFIER = Config("SVM", batch=16)
TRAINED_CLASSIFIERS = (NETWORK_CLASSIFIER, LOGISTIC_CLASSIFIER, SVM_CLASSIFIER)
CLASSIFIER_EPOCHS = 300
