"""Row-by-row reference implementations for testing Spark jobs that have no SQL equivalent."""

from collections import Counter, defaultdict
from math import log2


def sort_logins(logins):
    return sorted(logins, key=lambda row: (row["event_time"], row["log_id"]))


def _count_within(timestamps, now, lookback_seconds):
    return sum(
        (now - timestamp).total_seconds() <= lookback_seconds
        for timestamp in timestamps
    )


def enforce_blacklist(logins, _blacklist=None):
    failure_times = defaultdict(list)
    alert_times = defaultdict(list)
    blacklisted = {}
    blocked_counts = Counter()
    for row in sort_logins(logins):
        ip, now = row["ip_address"], row["event_time"]
        if ip in blacklisted:
            blocked_counts[ip, "any"] += 1
            blocked_counts[ip, row["status"]] += 1
        elif row["status"] == "failure":
            failure_times[row["user_id"]].append(now)
            if _count_within(failure_times[row["user_id"]], now, 600) >= 5:
                alert_times[ip].append(now)
                if _count_within(alert_times[ip], now, 1800) >= 3:
                    blacklisted[ip] = (row["log_id"], now)
    return [
        (ip, *trigger, blocked_counts[ip, "any"], blocked_counts[ip, "success"])
        for ip, trigger in blacklisted.items()
    ]


def blacklist_exposure(logins, blacklist):
    users_by_ip = defaultdict(set)
    ips_by_user = defaultdict(set)
    for row in logins:
        if row["status"] == "success":
            users_by_ip[row["ip_address"]].add(row["user_id"])
            ips_by_user[row["user_id"]].add(row["ip_address"])
    paths_by_user = defaultdict(list)
    for source_ip in (entry["ip_address"] for entry in blacklist):
        frontier, visited, hops = users_by_ip[source_ip], set(), 1
        while frontier:
            visited |= frontier
            for user_id in frontier:
                paths_by_user[user_id].append((hops, source_ip))
            frontier = {
                neighbour
                for user in frontier
                for ip in ips_by_user[user]
                for neighbour in users_by_ip[ip]
            } - visited
            hops += 1
    return [(user_id, *min(paths)) for user_id, paths in paths_by_user.items()]


def risk_propagation(logins, blacklist):
    blacklisted_ips = {entry["ip_address"] for entry in blacklist}
    ips_by_user = defaultdict(list)
    users_by_ip = defaultdict(list)
    for row in logins:
        if row["status"] == "failure":
            ips_by_user[row["user_id"]].append(row["ip_address"])
            users_by_ip[row["ip_address"]].append(row["user_id"])
    ip_risk = {ip: float(ip in blacklisted_ips) for ip in users_by_ip}
    for _ in range(10):
        user_risk = {
            user_id: sum(ip_risk[ip] for ip in ips) / len(ips)
            for user_id, ips in ips_by_user.items()
        }
        for ip in users_by_ip.keys() - blacklisted_ips:
            ip_risk[ip] = (
                0.85 * sum(map(user_risk.get, users_by_ip[ip])) / len(users_by_ip[ip])
            )
    return [
        (ip, len(users_by_ip[ip]), ip_risk[ip])
        for ip in users_by_ip.keys() - blacklisted_ips
    ]


def surprise(attempt, history):
    """Return an attempt's surprisal in bits, given ``(day, attempt)`` pairs for all accounts."""
    rows_with_age = (
        ((attempt["ingest_time"].date() - day).days, row) for day, row in history
    )
    recent_rows = ((age, row) for age, row in rows_with_age if 0 < age <= 90)
    user_history = [
        (age, row) for age, row in recent_rows if row["user_id"] == attempt["user_id"]
    ]

    def decayed_count(feature):
        return sum(
            0.5 ** (age / 14)
            for age, row in user_history
            if feature(row) == feature(attempt)
        )

    feature_priors = [
        (lambda row: row["status"], 1 / 2),
        (lambda row: row["event_time"].hour // 4, 1 / 6),
        (lambda row: row["ip_address"], 1 / 20),
    ]
    total = decayed_count(lambda row: None)
    return sum(
        log2((total + 1) / (decayed_count(feature) + prior))
        for feature, prior in feature_priors
    )


def area_under_roc(scored):
    """Compute ROC AUC from ``(score, label)`` pairs.

    This is the probability that a positive example outscores a negative one; ties count as half.
    """
    counts = Counter(scored)
    concordant_pairs = negatives_seen = 0
    for score in sorted({score for score, _ in counts}):
        concordant_pairs += counts[score, True] * (
            negatives_seen + counts[score, False] / 2
        )
        negatives_seen += counts[score, False]
    return concordant_pairs / (negatives_seen * (counts.total() - negatives_seen))
