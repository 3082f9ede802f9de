"""Gibbs step that samples the table count of each dish in a Pitman-Yor Chinese restaurant process.

Dishes are conditionally independent given the restaurant's auxiliary gamma variable and its
parent's probabilities. The probability that ``c`` customers occupy ``t`` tables is proportional to
``S(c, t) * rate ** t``, where S is the generalised Stirling number for the discount.
"""

from __future__ import annotations

import numpy as np

from authlens.llm.arrays import runs, stable_argsort

MAX_EXACT_CUSTOMERS = 256


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Return a lookup table of ``log S(c, t)`` for c and t up to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for c in range(max_customers):
        occupied = slice(1, c + 1)
        log_s[c + 1, 1:] = log_s[c, :-1]
        existing_table_term = log_s[c, occupied] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, occupied] = np.logaddexp(
            log_s[c + 1, occupied], existing_table_term
        )
    return log_s


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts, exactly up to ``MAX_EXACT_CUSTOMERS`` and by moment matching above."""
    tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    log_s = log_stirling(discount, int(customers[exact_idx].max(initial=1)))
    # Sample the dishes in batches, grouped by the bit length of their customer count.
    exact_idx = exact_idx[stable_argsort(customers[exact_idx])]
    for start, size in zip(*runs(np.frexp(customers[exact_idx] - 1)[1])):
        dishes = exact_idx[start : start + size]
        support = np.arange(1, customers[dishes[-1]] + 1)[:, None]
        log_weights = log_s[customers[dishes], support] + support * np.log(
            rates[dishes]
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dishes] = 1 + (cum_weights < cum_weights[-1] * rng.random(size)).sum(
            axis=0
        )
    is_large = customers > MAX_EXACT_CUSTOMERS
    tables[is_large] = 1 + _approximate_extra_tables(
        customers[is_large] - 1, rates[is_large], discount, rng
    )
    return tables


def _approximate_extra_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a binomial with the mean and variance at the saddle point of S's generating function."""
    target = np.log(customers / rates)
    log_odds = target.copy()
    for _ in range(30):
        # Newton's method on the log-odds of z: customers = rate * z * (1 - z) ** (discount - 1).
        softplus = np.logaddexp(0, log_odds)
        slope = 1 - discount * np.exp(log_odds - softplus)
        log_odds -= (log_odds - discount * softplus - target) / slope
    mean = -rates / discount * np.expm1(-discount * np.logaddexp(0, log_odds))
    success_prob = (
        customers / mean * np.exp(-np.logaddexp(0, log_odds + np.log(1 - discount)))
    )
    trials = np.ceil(mean / np.clip(success_prob, mean / customers, 1)).clip(
        1, customers
    )
    return rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
