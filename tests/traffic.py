"""Synthetic logins for comparing operators with naive reference implementations.

The data covers timestamp ties, window boundaries, hot keys and 64-bit IDs.
"""

import random
from collections import defaultdict

from tests.helpers import START_TIME, make_login

# Offset from START_TIME to an instant that is both a day boundary and a window bucket boundary.
SECONDS_TO_MIDNIGHT = 22 * 3600 + 300


def make_random_logins(seed, count=600):
    """Generate random logins with a skewed user distribution.

    About a third belong to user 1, and about half of those share one timestamp. The rest are
    spread across low-volume users.
    """
    rng = random.Random(seed)
    log_ids = rng.sample([*range(-5, count), *range(2**62, 2**62 + count)], count)

    def sample_offset():
        return (
            SECONDS_TO_MIDNIGHT
            + 150 * rng.randint(-12, 12)
            + rng.choice((0, 0, 1, -1, 90_000))
        )

    def sample_login(log_id):
        is_hot_key = rng.random() < 1 / 3
        return make_login(
            log_id,
            (
                SECONDS_TO_MIDNIGHT - 600
                if is_hot_key and rng.random() < 0.5
                else sample_offset()
            ),
            1 if is_hot_key else rng.randint(2, 14),
            f"192.0.2.{min(rng.randint(1, 12), rng.randint(1, 12))}",
            rng.choice(("failure", "failure", "success")),
        )

    return [sample_login(log_id) for log_id in log_ids]


def seconds_since_start(row, time_column="event_time"):
    return int((row[time_column] - START_TIME).total_seconds())


def iter_with_history(rows, key="user_id", order=("event_time", "log_id")):
    """Yield each row in sort order, paired with the same key's rows up to and including it."""
    history_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: [row[column] for column in order]):
        history_by_key[row[key]].append(row)
        yield row, list(history_by_key[row[key]])
