"""Training configurations for the study's models: features, class imbalance handling and holdout fraction."""

from dataclasses import dataclass, replace

from staytrail.features.datasets import CART_FEATURES, CONVERSION_FEATURES
from staytrail.features.encoding import FeatureSet
from staytrail.models.forest import Forest
from staytrail.models.learners import BoostedTrees, Learner
from staytrail.models.logistic import Logistic
from staytrail.models.network import Network


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for training one model.

    To handle class imbalance, use ``balance`` (balanced class weights), ``positive_weight`` (the weight of class 1) or
    ``oversample``.
    """

    name: str
    features: FeatureSet
    learner: Learner
    test_share: float
    balance: bool = False
    positive_weight: float = 1.0
    oversample: bool = False


# Page views are nearly collinear with overall activity, and a full one-hot encoding is collinear with the intercept.
_NON_COLLINEAR_FEATURES = replace(
    CONVERSION_FEATURES,
    numbers=tuple(name for name in CONVERSION_FEATURES.numbers if name != "num_views"),
    drop_first=True,
)
_UNSCALED_FEATURES = replace(CONVERSION_FEATURES, drop_first=True, standardize=False)
_UNSCALED_CART_FEATURES = replace(CART_FEATURES, drop_first=True, standardize=False)

LOGISTIC = TrainingConfig(
    "logistic_model", CONVERSION_FEATURES, Logistic(), 0.2, balance=True
)
LOGISTIC_REDUCED = TrainingConfig(
    "logistic_reduced_model", _NON_COLLINEAR_FEATURES, Logistic(), 0.2, balance=True
)
LOGISTIC_POLYNOMIAL = replace(
    LOGISTIC, name="logistic_polynomial_model", learner=Logistic(quadratic=True)
)
NEURAL = TrainingConfig("neural_model", CONVERSION_FEATURES, Network(), 0.2)
FOREST_WEIGHTED = TrainingConfig(
    "forest_weighted_model", CONVERSION_FEATURES, Forest(), 0.2, balance=True
)
FOREST_OVERSAMPLED = TrainingConfig(
    "forest_oversampled_model", CONVERSION_FEATURES, Forest(), 0.25, oversample=True
)
BOOSTED_WEIGHTED = TrainingConfig(
    "boosted_weighted_model",
    _UNSCALED_FEATURES,
    BoostedTrees(),
    0.3,
    positive_weight=20.0,
)

# The model used by the daily scoring job.
PRODUCTION = TrainingConfig(
    "train_conversion_model", _UNSCALED_FEATURES, BoostedTrees(), 0.3, oversample=True
)

CONVERSION_MODELS = (
    LOGISTIC,
    LOGISTIC_REDUCED,
    LOGISTIC_POLYNOMIAL,
    NEURAL,
    FOREST_WEIGHTED,
    FOREST_OVERSAMPLED,
    BOOSTED_WEIGHTED,
    PRODUCTION,
)

CART_COMPLETION = TrainingConfig(
    "cart_completion_model",
    _UNSCALED_CART_FEATURES,
    BoostedTrees(),
    0.3,
    positive_weight=10.0,
)
