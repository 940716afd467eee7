"""Cross-validated hyperparameter search that can stop and resume at any trial."""

import json
import math
import random
from collections.abc import Callable
from contextlib import closing
from dataclasses import asdict, dataclass
from itertools import batched, product
from statistics import fmean

from landloom.models.base import Learner
from landloom.models.folds import Fold
from landloom.session import iterate_concurrently
from landloom.storage import Folder

# The first batch of trials is random; later batches are sampled around the best previous trials.
TRIALS_PER_BATCH = 10
TOP_TRIAL_FRACTION = 0.2
SCORE_THRESHOLD = 0.98


@dataclass(frozen=True)
class Range:
    """The range of a numeric hyperparameter, which is integer-valued if both bounds are integers."""

    low: float
    high: float
    log: bool = False

    @property
    def is_whole(self) -> bool:
        """Whether the hyperparameter is an integer."""
        return isinstance(self.low, int) and isinstance(self.high, int)

    @property
    def sql_type(self) -> str:
        """The SQL type of the hyperparameter's column in the trials table."""
        return "int" if self.is_whole else "double"

    def draw(
        self, rng: random.Random, center: float | None = None, spread: float = 0.0
    ) -> float:
        """Sample uniformly, or from a Gaussian at `center` with stddev `spread` times the range."""
        transform, inverse_transform = (
            (math.log, math.exp) if self.log else (float, float)
        )
        low = transform(self.low)
        high = transform(self.high)
        stddev = spread * (high - low)
        sampled = (
            rng.uniform(low, high)
            if center is None
            else rng.gauss(transform(center), stddev)
        )
        value = min(max(inverse_transform(sampled), self.low), self.high)
        return round(value) if self.is_whole else float(value)


@dataclass(frozen=True)
class Choice:
    """The allowed values of a categorical hyperparameter."""

    options: tuple[str, ...]
    sql_type = "string"

    def draw(
        self, rng: random.Random, center: str | None = None, spread: float = 0.0
    ) -> str:
        """Sample a random option or keep `center`, which is more likely with a smaller `spread`."""
        return (
            rng.choice(self.options)
            if center is None or rng.random() < 2 * spread
            else center
        )


SearchSpace = dict[str, Range | Choice]


def best_trial(trials: list[dict]) -> dict:
    """Return the first trial with the highest score."""
    return max(trials, key=lambda trial: trial["score"])


def _suggest_params(
    space: SearchSpace, trial_number: int, history: list[dict], seed: int
) -> dict:
    rng = random.Random(f"{seed}/{trial_number}")
    if not history:
        return {name: distribution.draw(rng) for name, distribution in space.items()}
    ranked = sorted(history, key=lambda trial: -trial["score"])
    base_params = rng.choice(ranked[: math.ceil(TOP_TRIAL_FRACTION * len(ranked))])[
        "settings"
    ]
    spread = 0.6 / math.sqrt(len(history))
    return {
        name: distribution.draw(rng, base_params[name], spread)
        for name, distribution in space.items()
    }


def _validate_search_definition(log_dir: Folder, definition: dict) -> None:
    if not log_dir.has_document("search") and not log_dir.has_document("trial_0001"):
        log_dir.write_document("search", definition)
    saved_definition = (
        log_dir.read_document("search") if log_dir.has_document("search") else {}
    )
    for key, value in json.loads(json.dumps(definition)).items():
        if saved_definition.get(key) != value:
            raise ValueError(
                f"{log_dir.path} holds a search with another {key}; name a new run"
            )


def search(
    learner_factory: Callable[[dict], Learner],
    space: SearchSpace,
    folds: list[Fold],
    metric: str,
    max_trials: int,
    log_dir: Folder,
    metadata: dict,
    seed: int = 100,
) -> list[dict]:
    """Run trials until `max_trials` or `SCORE_THRESHOLD` is reached, resuming from `log_dir`.

    Each trial is logged with its settings, fold_scores and score as soon as it finishes.
    `metadata` describes the model and the data. Raises ValueError if the log was created with a
    different search space, metric, seed, fold count or metadata.
    """
    space_config = {name: asdict(distribution) for name, distribution in space.items()}
    _validate_search_definition(
        log_dir,
        metadata
        | {"space": space_config, "metric": metric, "seed": seed, "folds": len(folds)},
    )
    trials = []
    while len(trials) < max_trials and log_dir.has_document(
        f"trial_{len(trials) + 1:04}"
    ):
        trials.append(log_dir.read_document(f"trial_{len(trials) + 1:04}"))

    def evaluate_fold(task: tuple[dict, Fold]) -> float:
        params, fold = task
        return fold.scores(learner_factory(params))[metric]

    def is_finished() -> bool:
        return len(trials) == max_trials or any(
            t["score"] >= SCORE_THRESHOLD for t in trials
        )

    while not is_finished():
        history = trials[: len(trials) // TRIALS_PER_BATCH * TRIALS_PER_BATCH]
        trial_numbers = range(
            len(trials) + 1, min(len(history) + TRIALS_PER_BATCH, max_trials) + 1
        )
        batch_params = [
            _suggest_params(space, trial_number, history, seed)
            for trial_number in trial_numbers
        ]
        with closing(
            iterate_concurrently(
                log_dir.spark, evaluate_fold, product(batch_params, folds)
            )
        ) as results:
            for trial_number, params, scores in zip(
                trial_numbers, batch_params, batched(results, len(folds))
            ):
                trial_metrics = {"fold_scores": list(scores), "score": fmean(scores)}
                trials.append(
                    {"trial": trial_number, "settings": params} | trial_metrics
                )
                log_dir.write_document("best_settings", best_trial(trials))
                log_dir.write_document(f"trial_{trial_number:04}", trials[-1])
                if is_finished():
                    break
    return trials
