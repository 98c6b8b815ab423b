"""Column roles and default parameters of the transaction tables."""

from __future__ import annotations

from dataclasses import dataclass, field

KEY = "row_id"
TIME = "Time"
AMOUNT = "Amount"
LABEL = "Class"
BATCH = "batch"
POSITION = "row_position"

# Model features, in model order: the 28 anonymised components, then Amount.
# Time orders the rows but is not a feature.
V_COLUMNS = [f"V{i}" for i in range(1, 29)]
FEATURES = V_COLUMNS + [AMOUNT]

# Contract columns of a labeled table, in canonical order.
LABELED_COLUMNS = [TIME] + V_COLUMNS + [AMOUNT, LABEL]
INFERENCE_COLUMNS = [TIME] + V_COLUMNS + [AMOUNT]

# Bookkeeping columns that the contracts ignore.
EXEMPT_COLUMNS = (KEY, BATCH, "arrived_at")

DEV_SLICES = ("train", "model_valid", "calibration")

# Features that the stress what-if moves (the strongest fraud signals).
STRESS_FEATURES = ("V4", "V10", "V11", "V12", "V14", "V17")
# Upper clip of a stressed amount: the largest amount of the history.
AMOUNT_CAP = 25691.0


def production_names(n_batches: int) -> list[str]:
    """Names of the production batches: prod_1 .. prod_k."""
    if n_batches < 1:
        raise ValueError(f"need at least one production batch, got {n_batches}")
    return [f"prod_{i}" for i in range(1, n_batches + 1)]


def slice_names(n_batches: int) -> list[str]:
    """All slice names in time order."""
    return list(DEV_SLICES) + production_names(n_batches)


@dataclass(frozen=True)
class SplitParams:
    """Fractions of the three development slices and the number of production batches."""

    train: float = 0.5
    model_valid: float = 0.1
    calibration: float = 0.1
    n_batches: int = 3

    def as_row(self) -> dict:
        return {
            "train_fraction": float(self.train),
            "model_valid_fraction": float(self.model_valid),
            "calibration_fraction": float(self.calibration),
            "n_batches": int(self.n_batches),
        }


@dataclass(frozen=True)
class Costs:
    """Business cost of one missed fraud and of one false alarm."""

    false_negative: float = 100.0
    false_positive: float = 1.0


@dataclass(frozen=True)
class DriftParams:
    """PSI flag, number of baseline bins and share floor."""

    psi_threshold: float = 0.2
    bins: int = 10
    floor: float = 1e-6


@dataclass(frozen=True)
class DecisionLimits:
    """Review rules: relative PR-AUC drop (%), recall floor, drifted-feature share (%)."""

    pr_auc_drop_pct: float = 10.0
    recall_floor: float = 0.75
    drifted_features_pct: float = 50.0


@dataclass(frozen=True)
class StressParams:
    """What-if shift of one production batch."""

    batch: str = "prod_3"
    amount_scale: float = 3.0
    feature_shift: float = 2.5
    features: tuple = STRESS_FEATURES


@dataclass(frozen=True)
class ExplainParams:
    sample_size: int = 2000
    top_k: int = 15
    seed: int = 42


@dataclass(frozen=True)
class MonitorParams:
    split: SplitParams = field(default_factory=SplitParams)
    costs: Costs = field(default_factory=Costs)
    drift: DriftParams = field(default_factory=DriftParams)
    limits: DecisionLimits = field(default_factory=DecisionLimits)
