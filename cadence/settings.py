"""Parameters of the workflow and their defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class LogColumns:
    """Column names of a purchase log.

    ``key`` is the customer id (historically named ``customer_labels``),
    ``order`` the export's leading index, which is file order.
    """

    key: str = "customer_labels"
    time: str = "time"
    volume: str = "transactions"
    store: str = "store_code"
    order: str = "row_index"
    label: str = "binned_transactions"

    @property
    def content(self) -> list[str]:
        """Columns that make two log rows repeats of each other."""
        return [self.key, self.time, self.volume, self.store]


@dataclass(frozen=True)
class SequenceSettings:
    """How a purchase history becomes a fixed-length feature vector.

    Periods are ``period_days`` wide and numbered from 1 at the customer's
    first purchase; 0 is reserved for padding.  ``truncating='pre'`` keeps the
    latest ``max_len`` periods, ``padding='post'`` appends zeros.
    """

    period_days: int = 20
    max_len: int = 10
    padding: str = "post"
    truncating: str = "pre"

    def __post_init__(self) -> None:
        if self.period_days < 1 or self.max_len < 1:
            raise ValueError("period_days and max_len must be positive")
        if self.padding not in ("pre", "post") or self.truncating not in ("pre", "post"):
            raise ValueError("padding and truncating must be 'pre' or 'post'")


@dataclass(frozen=True)
class SplitSettings:
    """Seeds and fractions of the customer split, holdout and oversampling."""

    test_fraction: float = 0.30
    split_seed: int = 42
    validation_fraction: float = 0.20
    validation_seed: int = 44
    oversample_seed: int = 43


@dataclass(frozen=True)
class ModelSettings:
    """The recurrent classifier and its training schedule."""

    units: int = 64
    classes: tuple[int, ...] = (0, 1)
    low_sales: float = 1.0
    epochs: int = 10
    learning_rate: float = 1e-3
    batch_size: int = 32
    beta_1: float = 0.9
    beta_2: float = 0.999
    epsilon: float = 1e-7
    # The plateau rule on validation accuracy: halve the rate after
    # `patience` epochs without a gain above `min_delta`, never below `min_lr`.
    lr_factor: float = 0.5
    lr_patience: int = 2
    lr_min_delta: float = 1e-4
    min_lr: float = 1e-5
    clip_norm: float | None = 5.0
    init_seed: int = 7
    shard_seed: int = 45
    # Rows one training shard holds; the shard count follows from the data
    # size, never from the cluster size, so results do not depend on it.
    rows_per_shard: int = 8192
    # Weight averages per epoch: each shard trains on one slice of its rows per
    # round, then all shards are averaged.  More rounds keep shards closer
    # together when there are many of them.
    syncs_per_epoch: int = 1
    sequence: SequenceSettings = field(default_factory=SequenceSettings)
