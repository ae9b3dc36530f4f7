"""Cutoff selection with a false rejection rate certified on labelled documents.

Implements split fixed-sequence testing from Angelopoulos et al., "Learn then Test" (2021), using only aggregate
counts. A rule's cutoffs are numbered by level, from 1 (the most lenient); level 0 disables the rule. A *setting*
holds one level per rule, and a document's *profile* holds the first level at which each rule rejects it.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

Levels = tuple[int, ...]

# Bad documents that a stricter cutoff must reject per additional false rejection, from conservative to aggressive.
FALSE_REJECTION_COSTS = (1e12, 64, 16, 4)


@dataclass(frozen=True)
class Certificate:
    """A setting, the number of held-out good documents it ``rejected``, and the ``upper_bound`` on the true rate."""

    setting: Levels
    rejected: int = 0
    upper_bound: float = 0.0


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the exact binomial probability ``P(X <= successes)``."""
    if successes < 0 or successes >= trials or rate in (0, 1):
        return float(successes >= trials * rate)
    if successes > trials * rate:
        return 1 - _lower_tail(trials - successes - 1, trials, 1 - rate)
    return _lower_tail(successes, trials, rate)


def _lower_tail(successes: int, trials: int, rate: float) -> float:
    """Sum the lower binomial tail. Terms shrink below the mean, so add them largest first until the sum converges."""
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    term = math.exp(
        log_comb + successes * math.log(rate) + (trials - successes) * math.log1p(-rate)
    )
    total = 0.0
    while total + term > total:
        total += term
        term *= successes * (1 - rate) / ((trials - successes + 1) * rate)
        successes -= 1
    return total


def upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true rate at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high


def count_rejected(setting: Levels, profiles: Counter[Levels]) -> int:
    """Count the documents that fail at least one rule under ``setting``."""
    return sum(
        count
        for profile, count in profiles.items()
        if any(map(int.__le__, profile, setting))
    )


def generate_stricter_settings(
    max_levels: Sequence[int], good: Counter[Levels], bad: Counter[Levels]
) -> Iterator[Levels]:
    """Yield settings that greedily tighten one rule at a time, to the most lenient level that maximizes net gain."""
    setting = (0,) * len(max_levels)
    for cost in FALSE_REJECTION_COSTS:
        while True:
            options = [setting] + [
                (*setting[:rule_index], level, *setting[rule_index + 1 :])
                for rule_index, max_level in enumerate(max_levels)
                for level in range(setting[rule_index] + 1, max_level + 1)
            ]
            best = max(
                options,
                key=lambda option: count_rejected(option, bad)
                - cost * count_rejected(option, good),
            )
            if best == setting:
                break
            yield (setting := best)


def certify(
    max_levels: Sequence[int],
    good: Counter[Levels],
    bad: Counter[Levels],
    held_out: Counter[Levels],
    max_rate: float,
    alpha: float,
) -> Certificate:
    """Test the tuned settings in order and certify the last one before the bound on ``held_out`` exceeds ``max_rate``.

    The sequence is independent of the held-out documents, so stopping at the first failure controls the
    family-wise error rate at ``alpha``, regardless of how many settings are tested.
    """
    certificate = Certificate((0,) * len(max_levels))
    for setting in generate_stricter_settings(max_levels, good, bad):
        n_rejected = count_rejected(setting, held_out)
        bound = upper_bound(n_rejected, held_out.total(), alpha)
        if bound > max_rate:
            break
        certificate = Certificate(setting, n_rejected, bound)
    return certificate
