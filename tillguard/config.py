"""Configuration for the detectors, the cost model and monitoring."""

from dataclasses import dataclass

SEED = 42

# Fraction of traffic that a detector flags as anomalous until a threshold is chosen.
CONTAMINATION = 0.002


@dataclass(frozen=True)
class ForestConfig:
    """Isolation forest hyperparameters. ``feature_share`` is the fraction of features available to each tree."""

    n_trees: int = 100
    sample_size: int = 256
    feature_share: float = 1.0
    bootstrap: bool = False
    contamination: float = CONTAMINATION
    seed: int = SEED

    def __post_init__(self):
        if self.n_trees < 1 or self.sample_size < 1:
            raise ValueError("a forest needs at least one tree and one row per tree")
        if not 0 < self.feature_share <= 1 or not 0 <= self.contamination <= 1:
            raise ValueError(
                "feature_share and contamination are shares between 0 and 1"
            )


# Larger forest used by the training job and its cross-validation.
TRAINING_FOREST = ForestConfig(n_trees=200, feature_share=0.8, bootstrap=True)


@dataclass(frozen=True)
class CostConfig:
    """Misclassification costs and manual review capacity. ``days`` is the period covered by the scores."""

    false_positive_cost: float = 10.0
    false_negative_cost: float = 100.0
    daily_review_capacity: int = 100
    target_precision: float = 0.95
    days: int = 30


@dataclass(frozen=True)
class MonitoringConfig:
    """Monitoring windows and alert thresholds. Drops are absolute differences in AUPRC."""

    window_size: int = 1000
    recent_windows: int = 10
    drift_level: float = 0.05
    degraded_drop: float = 0.1
    retraining_drop: float = 0.2
    cooldown_s: int = 3600
