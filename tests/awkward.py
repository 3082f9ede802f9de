"""Small synthetic input tables that cover the edge cases the schemas allow.

Timestamps fall on or next to rule thresholds and span midnight and a DST gap. The data is skewed
towards one user and one IP address, with a burst of duplicates in a single second. Ids need 64 bits
and are not ordered by time.
"""

import hashlib
import random
from datetime import datetime, timedelta

from authlens import schema

SNAPSHOT_TIME = datetime(2025, 3, 29)
LARGE_ID = 2**40

USERNAMES = [
    "shared",
    "José",
    "ana maria",
    "Ölaf",
    "борис",
    "x' OR '1'='1",
    "idle",
    "zoe",
    "kim",
    "",
]
USER_IDS = [1, 2, 3, 4, 5, 6, 7, 9, 10, LARGE_ID]
ACTIVE_USER_IDS = [user_id for user_id in USER_IDS if user_id != 7]
ADDRESSES = [
    *(f"192.0.2.{host}" for host in range(1, 9)),
    "198.51.100.255",
    "198.51.100.256",
    "198.51.100.07",
    " 192.0.2.1",
    "192.0.2.1:443",
    '192.0.2.1, "proxy" ',
    "2001:db8::a",
    "2001:DB8::A",
    "hôte",
    "\U0001f600",
    "～",
    "1",
    "",
]
ALERT_TYPES = ["Brute Force Login Attempt"] * 6 + [
    "Brute Force (Scan)",
    "brute force login attempt",
]


def make_edge_case_tables(seed=7):
    """Return ``{table: records}`` for every input table."""
    rng = random.Random(seed)

    def pick(*choices):
        return rng.choice(choices)

    def pick_skewed(values):
        return values[0] if rng.random() < 0.35 else rng.choice(values)

    def random_time_near(anchor, min_step, max_step):
        steps = rng.randint(min_step, max_step)
        return anchor + timedelta(seconds=150 * steps + pick(0, 0, 0, 1))

    def random_time():
        anchor = pick(
            SNAPSHOT_TIME,
            SNAPSHOT_TIME,
            datetime(2025, 3, 9, 2),
            datetime(2025, 3, 27, 6),
        )
        return random_time_near(anchor, *pick((-30, 4), (-30, 4), (-600, 20)))

    def random_ids(count):
        return rng.sample(
            [*range(1, count), *range(LARGE_ID, LARGE_ID + count // 4)], count
        )

    def make_records(table, count, *factories):
        return [
            dict(zip(table.columns, [key, *(factory() for factory in factories)]))
            for key in random_ids(count)
        ]

    def random_user_id():
        return pick_skewed(ACTIVE_USER_IDS)

    def random_ip():
        return pick_skewed(ADDRESSES)

    def random_status():
        return pick("failure", "failure", "success")

    def with_edge_cases(factory, *edge_cases):
        return lambda: pick(None, *edge_cases) if rng.random() < 0.08 else factory()

    def one_of(*choices):
        return lambda: pick(*choices)

    logins = make_records(
        schema.LOGINS,
        1500,
        random_user_id,
        random_time,
        random_ip,
        random_status,
        one_of(0, 1, None),
    )
    for row in logins[:250]:
        row.update(
            user_id=1,
            event_time=SNAPSHOT_TIME - timedelta(seconds=600),
            ip_address=ADDRESSES[0],
        )
    for row in logins:
        # One account is attacked only towards the end, which makes its failure rate spike.
        if row["user_id"] == 2 and row["event_time"] < SNAPSHOT_TIME - timedelta(
            minutes=30
        ):
            row["status"] = "success"
        text = (
            f"{row['user_id']}|{row['ip_address']}|{row['event_time']}|{row['status']}"
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        row["log_hash"] = pick(digest, digest, digest, digest.upper(), "", None)
    random_log_id = one_of(*(row["log_id"] for row in logins[200:700]))

    feed = make_records(
        schema.LOGIN_FEED,
        900,
        lambda: random_time_near(SNAPSHOT_TIME + timedelta(days=pick(0, 0, 2)), 0, 25),
        with_edge_cases(random_user_id, -1, 8),
        lambda: None,
        with_edge_cases(random_ip, "é" * 45, "9" * 46),
        with_edge_cases(random_status, "FAILURE", "Success", " failure", "locked"),
        one_of(None, "forged"),
    )
    for row in feed:
        lag = pick(
            0, 0, 0, 0.5, -0.5, -1.5, 600, 600.5, 600.500001, 601, -3000, 90000, None
        )
        row["event_time"] = (
            None if lag is None else row["ingest_time"] - timedelta(seconds=lag)
        )

    random_username = one_of(
        *USERNAMES, "SHARED", "jose", "JOSÉ", "zoe ", "new", "NÉW", "ghost", "n" * 51
    )

    def random_log_line():
        invalid_times = [
            "2025-02-30 00:00:00",
            "2025-03-09 24:00:00",
            "2025-3-9 02:30:00",
            "",
        ]
        time = pick(*invalid_times) if rng.random() < 0.05 else random_time()
        fields = [
            time,
            pick("shared", random_username()),
            pick(random_ip(), random_ip(), "9" * 46),
        ]
        text = " | ".join(
            map(
                str,
                [*fields, pick(random_status(), random_status(), "FAILURE", "locked")],
            )
        )
        malformed_lines = [
            "",
            f" Inserted → {text}",
            f"Inserted → {text} | more",
            f"Inserted -> {text}",
        ]
        return pick(*malformed_lines) if rng.random() < 0.1 else f"Inserted → {text}"

    random_note = one_of(None, "seen", 'said "no",\nthen left')
    random_severity = one_of("high", "high", "medium", "low", None)
    blacklisted_ips = [
        ADDRESSES[2],
        ADDRESSES[3],
        "2001:DB8::A",
        "",
        "203.0.113.9",
        "203.0.113.10",
    ]
    dates = [
        SNAPSHOT_TIME - timedelta(seconds=1500),
        None,
        SNAPSHOT_TIME,
        SNAPSHOT_TIME + timedelta(seconds=300),
    ]
    dates += [
        SNAPSHOT_TIME - timedelta(days=14),
        SNAPSHOT_TIME - timedelta(days=14, seconds=1),
    ]
    id_changes = [
        (1, 101),
        (1, 101),
        (2, 102),
        (2, 103),
        (3, 104),
        (8, 104),
        (4, 5),
        (5, 105),
        (6, 6),
    ]
    id_changes += [(7, None), (7, 107), (None, 107), (LARGE_ID, 2 * LARGE_ID)]

    def to_records(table, tuples):
        return [dict(zip(table.columns, values)) for values in tuples]

    edits = [{}] * 6 + [
        {"user_id": 8},
        {"user_id": 2, "status": "success"},
        {"ip_address": "::A"},
    ]
    edits += [{"event_time": SNAPSHOT_TIME}, {"event_time": datetime(2024, 1, 1)}]
    backup = [row | edits[index % len(edits)] for index, row in enumerate(logins[::2])]
    backup += [
        row | {"log_id": 3 * LARGE_ID + index} for index, row in enumerate(backup[:20])
    ]

    return {
        schema.LOGIN_BACKUP: backup,
        schema.USER_ACCOUNTS: to_records(
            schema.USER_ACCOUNTS, zip(USER_IDS, USERNAMES, "abcdefghij")
        ),
        schema.LOGINS: logins,
        schema.ALERTS: make_records(
            schema.ALERTS,
            500,
            with_edge_cases(random_log_id),
            one_of(*ALERT_TYPES),
            random_severity,
            random_note,
            with_edge_cases(random_time),
        ),
        schema.IP_BLACKLIST: to_records(
            schema.IP_BLACKLIST,
            zip(random_ids(6), blacklisted_ips, ["manual", None] * 3, dates),
        ),
        schema.LOGIN_FEED: feed + rng.choices(feed, k=80),
        schema.LOGIN_LINES: make_records(schema.LOGIN_LINES, 600, random_log_line),
        schema.USER_FEED: make_records(
            schema.USER_FEED,
            80,
            with_edge_cases(random_username),
            one_of("h", "h", "h" * 255, "h" * 256, None),
        ),
        schema.ALERT_FEED: make_records(
            schema.ALERT_FEED,
            300,
            with_edge_cases(random_log_id, -5),
            with_edge_cases(one_of(*ALERT_TYPES), "t" * 50, "t" * 51),
            with_edge_cases(random_severity, "HIGH", "urgent"),
            random_note,
        ),
        schema.BLACKLIST_FEED: make_records(
            schema.BLACKLIST_FEED,
            80,
            with_edge_cases(random_ip, "9" * 46),
            with_edge_cases(random_note, "r" * 255, "r" * 256),
            one_of(*dates),
        ),
        schema.PURGE_REQUESTS: make_records(
            schema.PURGE_REQUESTS,
            80,
            one_of(1, 2, 7, 8, None),
            with_edge_cases(random_log_id, -5),
        ),
        schema.USER_ID_CHANGES: to_records(
            schema.USER_ID_CHANGES,
            ((key, *change) for key, change in enumerate(id_changes)),
        ),
        schema.LOGIN_REVIEWS: make_records(
            schema.LOGIN_REVIEWS, 400, random_log_id, one_of(True, False, None)
        ),
    }
