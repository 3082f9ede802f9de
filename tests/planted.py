"""Four weeks of synthetic office logins with injected attacks and review labels for a subset."""

import random
from datetime import timedelta

from authlens.schema import LOGIN_REVIEWS, LOGINS
from tests.awkward import ADDRESSES, LARGE_ID, SNAPSHOT_TIME

_USERS = [*range(1, 30), LARGE_ID]


def make_attack_scenario_tables(seed=3):
    """Return ``{table: records}`` for the login and review tables.

    Includes edge-case IP addresses, duplicates, and null and superseded review verdicts.
    """
    rng, logins, reviews = random.Random(seed), [], []

    def add_login(user_id, ip_address, event_time, status, is_attack):
        log_id = LARGE_ID + 7 * len(logins)
        logins.append(
            dict(zip(LOGINS.columns, (log_id, user_id, event_time, ip_address, status)))
        )
        for verdict in rng.choice(
            ([], [], [is_attack], [not is_attack, is_attack, None])
        ):
            reviews.append(
                {"review_id": len(reviews), "log_id": log_id, "is_attack": verdict}
            )

    def random_time(day, start_hour, end_hour):
        return day + timedelta(
            seconds=rng.randrange(3600 * start_hour, 3600 * end_hour)
        )

    for day in (SNAPSHOT_TIME - timedelta(days=days_ago) for days_ago in range(1, 29)):
        for user_id in rng.choices(_USERS, k=90 if day.weekday() < 5 else 10):
            ip_address = rng.choice((ADDRESSES[user_id % len(ADDRESSES)], "gateway"))
            status = "failure" if rng.random() < 0.1 else "success"
            add_login(user_id, ip_address, random_time(day, 8, 12), status, False)

        target_user_id = rng.choice(_USERS)
        attack_start = random_time(day, 0, 23)
        for _ in range(rng.randint(6, 20)):
            event_time = attack_start + timedelta(seconds=rng.choice((0, 0, 5, 60)))
            add_login(target_user_id, f"guesser {day.day}", event_time, "failure", True)
        for user_id in rng.sample(_USERS, 4) * 2:
            add_login(
                user_id,
                f"sprayer {day.day // 3}",
                random_time(day, 0, 24),
                "failure",
                True,
            )
    return {LOGINS: logins, LOGIN_REVIEWS: reviews}
