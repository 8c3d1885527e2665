"""Configuration for a pipeline run."""

from dataclasses import dataclass
from datetime import datetime

from ordersentry.columns import FEATURE_SETS

CHOICES = {
    "label_policy": ("status", "status_or_severe_delay", "risk_score"),
    "feature_set": tuple(FEATURE_SETS),
    "resampling": ("undersample", "smote", "none"),
    "tune_on": ("test", "validation"),
}


@dataclass(frozen=True)
class Settings:
    """Pipeline settings. Runs are deterministic given the same settings and data.

    Attributes:
        label_policy: The policy for labelling orders as problematic.
        train_start: Inclusive start of the purchase date window used for modelling, or None for no
            lower bound. The default window excludes the low-volume months at both ends of the data.
        train_end: Exclusive end of the purchase date window, or None for no upper bound.
        feature_set: The set of feature table columns used as model inputs.
        test_share: The fraction of each class held out for testing.
        resampling: The method used to balance classes in the training set.
        seed: The seed for all random operations.
        folds: The number of cross-validation folds.
        trials: The number of hyperparameter tuning trials for the boosted-tree model.
        tune_on: Whether trials are evaluated on the test set or on a validation split of the
            training set. The latter keeps the test set out of the hyperparameter search.
        max_fit_rows: The maximum size of the seeded, stratified training sample used to fit a
            classifier. Preprocessing, scores, metrics and explanations cover all rows.
    """

    label_policy: str = "status"
    train_start: str | None = "2017-01-01"
    train_end: str | None = "2018-09-01"
    feature_set: str = "standard"
    test_share: float = 0.2
    resampling: str = "undersample"
    seed: int = 42
    folds: int = 5
    trials: int = 50
    tune_on: str = "test"
    max_fit_rows: int = 60_000

    def __post_init__(self):
        for name, options in CHOICES.items():
            if getattr(self, name) not in options:
                raise ValueError(f"{name} must be one of {', '.join(options)}")
        start, end = (
            d and datetime.fromisoformat(d) for d in (self.train_start, self.train_end)
        )
        if start and end and start >= end:
            raise ValueError("train_start must lie before train_end")
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie between 0 and 1")
        if (self.resampling, self.tune_on) == ("smote", "validation"):
            raise ValueError(
                "Synthetic rows would leak a validation slice into the fit"
            )
        if self.folds < 2 or self.trials < 1:
            raise ValueError("At least two folds and one trial are needed")
        if self.max_fit_rows < 2:
            raise ValueError("max_fit_rows must leave room for both classes")
