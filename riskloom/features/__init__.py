"""Declarative feature definitions: descriptors, encoders and the standard recipes built from them."""

from riskloom.features.descriptors import Encoder, Feature, each, group_features
from riskloom.features.encoders import (
    EqualCountBucket,
    Frequency,
    GroupStat,
    GroupSummary,
    LabelCode,
    LumpRare,
    MinMaxScale,
    OutOfFoldTargetMean,
    Standardize,
    TargetMean,
)
from riskloom.features.fitting import FittedFeatures, build_features, fit_features

__all__ = [
    "Encoder",
    "EqualCountBucket",
    "Feature",
    "FittedFeatures",
    "Frequency",
    "GroupStat",
    "GroupSummary",
    "LabelCode",
    "LumpRare",
    "MinMaxScale",
    "OutOfFoldTargetMean",
    "Standardize",
    "TargetMean",
    "build_features",
    "each",
    "fit_features",
    "group_features",
]
