"""Registry of tuned models, stacking ensembles and their hyperparameter search spaces."""

from collections.abc import Sequence
from dataclasses import fields, replace

from landloom.functions.names import get_option
from landloom.models.bagging import BaggedBoosting
from landloom.models.base import Learner
from landloom.models.boosting import BoostedTrees
from landloom.models.forests import BalancedForest, ExtraTrees, RandomForest
from landloom.models.logistic import Logistic
from landloom.models.search import Choice, Range
from landloom.models.spark_ml import DistributedForest
from landloom.models.stacking import Stack
from landloom.operators.sampling import NUM_FOLDS

BASE_MODELS = {
    "boosted": BoostedTrees(),
    "deep_boosted": BoostedTrees(
        rounds=500,
        learning_rate=0.22,
        leaves=1 << 24,
        feature_share=0.1,
        row_share=1.0,
        depth=24,
        l1_penalty=0.001,
        l2_penalty=0.01,
        min_leaf_rows=1,
        min_leaf_weight=1.0,
        min_gain=0.00037,
        patience=None,
    ),
    "bagged_boosted": BaggedBoosting(
        feature_share=1.0,
        boosting=replace(
            BaggedBoosting.boosting, rounds=800, learning_rate=0.167, leaves=66
        ),
    ),
    "random_forest": RandomForest(),
    "extra_trees": ExtraTrees(),
    "balanced_forest": BalancedForest(),
}
# These models have no limit on training rows. They can be used as base models in a custom stack.
DISTRIBUTED_MODELS = {"distributed_forest": DistributedForest(), "logistic": Logistic()}


def _make_final_learner(
    rounds: int, learning_rate: float, leaves: int, features: float, row_share: float
) -> BoostedTrees:
    tuned = BoostedTrees(
        rounds,
        learning_rate,
        leaves,
        features,
        row_share,
        l1_penalty=0.003,
        l2_penalty=0.06,
    )
    return replace(tuned, min_leaf_rows=6, patience=None, balanced=False, seed=7)


FINAL_MODELS = {
    "boosted": _make_final_learner(161, 0.0083, 51, 0.91, 0.98),
    "logistic": Logistic(),
}


def _get_base_learners(*names: str) -> tuple[Learner, ...]:
    return tuple(
        get_option(BASE_MODELS | DISTRIBUTED_MODELS, name, "base model")
        for name in names
    )


def _without_class_weights(learner: Learner) -> Learner:
    return replace(learner, balanced=False) if hasattr(learner, "balanced") else learner


_CORE_BASE_MODEL_NAMES = ("boosted", "deep_boosted", "random_forest", "extra_trees")

# Preset stacks. Each final model has its own tuned rounds, learning rate, leaves and sampling rates.
STACKS = {
    "four": Stack(
        _get_base_learners(*_CORE_BASE_MODEL_NAMES),
        _make_final_learner(257, 0.0058, 17, 0.66, 0.51),
    ),
    "four_bagged": Stack(
        _get_base_learners(*_CORE_BASE_MODEL_NAMES, "bagged_boosted"),
        _make_final_learner(108, 0.0106, 21, 0.27, 0.84),
    ),
    "four_balanced": Stack(
        _get_base_learners(*_CORE_BASE_MODEL_NAMES, "balanced_forest"),
        _make_final_learner(121, 0.0109, 18, 0.79, 0.95),
    ),
    "full": Stack(_get_base_learners(*BASE_MODELS), FINAL_MODELS["boosted"]),
    "full_unweighted": Stack(
        tuple(map(_without_class_weights, _get_base_learners(*BASE_MODELS))),
        _make_final_learner(111, 0.0107, 57, 0.59, 0.52),
    ),
}

MODELS = (
    BASE_MODELS | DISTRIBUTED_MODELS | {"bagged_boosting": BaggedBoosting()} | STACKS
)

_FRACTION_RANGE = Range(0.1, 1.0)
_FOREST_SPACE = {
    "trees": Range(800, 3500),
    "depth": Range(6, 50),
    "feature_share": _FRACTION_RANGE,
    "row_share": Range(0.1, 0.9999),
}
_REGULARIZATION_SPACE = {
    "l1_penalty": Range(0.001, 5.0, log=True),
    "l2_penalty": Range(0.01, 50.0, log=True),
}
_MIN_LEAF_SPACE = {
    "min_leaf_rows": Range(1, 25),
    "min_leaf_weight": Range(1e-6, 0.01, log=True),
}
BOOSTING_SPACE = {
    "rounds": Range(600, 4500),
    "learning_rate": Range(0.005, 1.0, log=True),
    "leaves": Range(20, 80),
    "feature_share": _FRACTION_RANGE,
    "row_share": _FRACTION_RANGE,
}
BASE_MODEL_SPACES = {
    "boosted": {
        **BOOSTING_SPACE,
        **_REGULARIZATION_SPACE,
        **_MIN_LEAF_SPACE,
        "sampling": Choice(("uniform", "gradient")),
    },
    "deep_boosted": {
        "rounds": Range(500, 2500),
        "learning_rate": Range(0.08, 1.0, log=True),
        "depth": Range(6, 24),
        "feature_share": _FRACTION_RANGE,
        "row_share": _FRACTION_RANGE,
        **_REGULARIZATION_SPACE,
        "min_gain": Range(1e-9, 1.0, log=True),
    },
    "bagged_boosted": {
        "learning_rate": Range(0.001, 1.0, log=True),
        "leaves": Range(20, 72),
        "min_leaf_rows": Range(2, 25),
        "l2_penalty": Range(0.001, 20.0, log=True),
    },
    "random_forest": _FOREST_SPACE,
    "extra_trees": _FOREST_SPACE
    | {"trees": Range(600, 3500), "min_leaf_rows": Range(1, 10)},
    "balanced_forest": _FOREST_SPACE | {"trees": Range(500, 3500)},
}
FINAL_MODEL_SPACE = {
    "rounds": Range(80, 500),
    "learning_rate": Range(0.005, 0.05, log=True),
    "leaves": Range(16, 80),
    "feature_share": Range(0.2, 1.0),
    "row_share": Range(0.5, 1.0),
    **_REGULARIZATION_SPACE,
    **_MIN_LEAF_SPACE,
}


def _setting_names(learner: Learner) -> set[str]:
    nested_names = (
        _setting_names(learner.boosting) if hasattr(learner, "boosting") else set()
    )
    return {field.name for field in fields(learner)} | nested_names


def _with_shared_settings(
    learners: Sequence[Learner], settings: dict
) -> tuple[Learner, ...]:
    names_per_learner = [_setting_names(learner) for learner in learners]
    if unknown := settings.keys() - set().union(*names_per_learner):
        raise ValueError(
            f"Unknown settings for the base models: {', '.join(sorted(unknown))}"
        )
    return tuple(
        with_settings(
            learner, {name: settings[name] for name in settings.keys() & supported}
        )
        for learner, supported in zip(learners, names_per_learner)
    )


def with_settings(learner: Learner, settings: dict | None) -> Learner:
    """Return a copy of the learner with the given settings overridden.

    Settings that a stacking or bagging ensemble does not define are forwarded to its final or
    boosted model. Settings under the `base` key apply to each base model that supports them.
    """
    settings = settings or {}
    overrides = {
        name: settings[name]
        for name in settings.keys() & {f.name for f in fields(learner)}
    }
    remaining = {
        name: value for name, value in settings.items() if name not in overrides
    }
    if "base" in overrides:
        overrides["base"] = _with_shared_settings(learner.base, overrides["base"])
    for attr in ("final", "boosting"):
        if remaining and hasattr(learner, attr):
            overrides[attr], remaining = (
                with_settings(getattr(learner, attr), remaining),
                {},
            )
    if remaining:
        raise ValueError(
            f"Unknown settings for {type(learner).__name__}: {', '.join(remaining)}"
        )
    return replace(learner, **overrides)


def custom_stack(
    base_models: Sequence[str],
    final_model: str = "logistic",
    final_settings: dict | None = None,
    folds: int = NUM_FOLDS,
    passthrough: bool = False,
) -> Stack:
    """Build a stacking ensemble from model names."""
    final_learner = with_settings(
        get_option(FINAL_MODELS, final_model, "final model"), final_settings
    )
    return Stack(_get_base_learners(*base_models), final_learner, folds, passthrough)


def serialize_settings(value):
    """Convert a learner's settings to plain dicts and lists for the run log."""
    if isinstance(value, Learner):
        settings = {
            field.name: serialize_settings(getattr(value, field.name))
            for field in fields(value)
        }
        return {"model": type(value).__name__} | settings
    return (
        [serialize_settings(item) for item in value]
        if isinstance(value, tuple)
        else value
    )
