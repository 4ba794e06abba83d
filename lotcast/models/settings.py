"""Random forest hyperparameters."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for training a forest.

    Training time grows with ``trees``, ``max_depth`` and ``input_share``, the fraction of features tried per split.

    Each feature is discretized into at most ``max_bins`` bins, so one level of all trees takes one pass over the rows.
    A split must leave ``min_leaf_rows`` in each child and reduce its rows' variance by ``min_gain_share`` of the overall
    label variance. This stops trees early in off-peak hours, which account for most rows but carry little signal.

    The two shorter horizons only use a slot's hour, unless ``by_half_hour`` adds its minute as a feature. Staff and
    the first patients arrive within one half hour, so this removes most of those horizons' large errors.
    """

    trees: int = 100
    max_depth: int = 12
    input_share: float = 1.0
    max_bins: int = 32
    min_leaf_rows: int = 2
    min_gain_share: float = 0.0001
    seed: int = 42
    by_half_hour: bool = False


DEFAULT_FOREST_SETTINGS = ForestSettings()

# A single site's data is small and noisy, so deeper trees overfit.
SITE_FOREST_SETTINGS = ForestSettings(
    max_depth=8, min_leaf_rows=5, min_gain_share=0.0008
)
