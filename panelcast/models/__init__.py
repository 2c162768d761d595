"""Gradient-boosted regressors trained as Spark jobs, and their persistence."""

from panelcast.models.binning import add_bins, edges_frame, quantile_edges
from panelcast.models.boosting import (
    BoostedTrees,
    BoosterSpec,
    FeatureLayout,
    fit_booster,
    fit_boosters,
    load_model,
    make_layout,
    save_model,
)

__all__ = [
    "BoostedTrees",
    "BoosterSpec",
    "FeatureLayout",
    "add_bins",
    "edges_frame",
    "fit_booster",
    "fit_boosters",
    "load_model",
    "make_layout",
    "quantile_edges",
    "save_model",
]
