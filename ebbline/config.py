"""Configuration for churn labels and the feature table."""

import math
from dataclasses import dataclass

from ebbline.schemas import FEATURES

# Descriptions of non-product invoice lines, matched exactly.
NON_PRODUCT_DESCRIPTIONS = ("Manual", "Discount", "This is a test product.")

TUKEY_MULTIPLIER = 1.5
SEED = 42


@dataclass(frozen=True)
class ChurnConfig:
    """Settings for deriving features and labels from invoice lines.

    Attributes:
        obs_months: Length of the observation window over which features are computed.
        label_months: Length of the subsequent label window, used to determine churn.
        churn_threshold: A customer has churned if their label-window spend is at most this fraction of their
            observed value.
        excluded_descriptions: Lines with one of these descriptions are dropped during cleaning.
        clipped_features: The features whose outliers are clipped.
        fence_multiplier: Tukey fence multiplier. Values more than this many IQRs below Q1 or above Q3 are outliers.
    """

    obs_months: int = 3
    label_months: int = 3
    churn_threshold: float = 0.2
    excluded_descriptions: tuple[str, ...] = NON_PRODUCT_DESCRIPTIONS
    clipped_features: tuple[str, ...] = FEATURES
    fence_multiplier: float = TUKEY_MULTIPLIER

    def __post_init__(self) -> None:
        validate_window_lengths(self.obs_months, self.label_months)
        if not math.isfinite(self.churn_threshold):
            raise ValueError(
                f"The churn threshold must be a finite number, got {self.churn_threshold}"
            )
        if not self.fence_multiplier >= 0:
            raise ValueError(
                f"The fence multiplier must not be negative, got {self.fence_multiplier}"
            )


def validate_window_lengths(*lengths: int) -> None:
    """Raise ``ValueError`` unless every length is a positive integer number of months."""
    for months in lengths:
        if not isinstance(months, int) or months <= 0:
            raise ValueError(
                f"Window lengths must be positive whole numbers of months, got {months!r}"
            )


DEFAULT_CONFIG = ChurnConfig()
