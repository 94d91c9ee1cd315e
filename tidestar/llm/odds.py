"""Binomial thresholds for hash collision counts."""

import math


def binomial_lower_bound(n_trials: int, p: float, *, risk: float) -> int:
    """Return the largest ``k <= n_trials`` with ``P(X < k) <= risk``.

    ``X`` is the number of successes in ``n_trials`` independent trials with probability ``p``.
    """
    cdf = 0.0
    for k in range(n_trials):
        cdf += math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
        if cdf > risk:
            return k
    return n_trials
