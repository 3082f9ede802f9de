"""Detection rule thresholds and alert message templates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from authlens.functions.clock import subtract_seconds


@dataclass(frozen=True)
class Rule:
    """Triggers when a key has ``threshold`` events within ``lookback`` seconds (inclusive)."""

    threshold: int
    lookback: int

    def __post_init__(self) -> None:
        if self.threshold < 1 or self.lookback < 0:
            raise ValueError(
                f"{self} needs a positive threshold and a look-back of 0 or more"
            )

    def __str__(self) -> str:
        return f"{self.threshold}/{self.lookback}"

    @classmethod
    def parse(cls, text: str) -> Rule:
        """Parse a rule in ``threshold/lookback`` format, such as ``5/600``."""
        threshold, lookback = text.split("/")
        return cls(int(threshold), int(lookback))

    def horizon(self, now: datetime) -> datetime:
        """Return the inclusive start of the lookback window ending at ``now``."""
        return subtract_seconds(now, self.lookback)


@dataclass(frozen=True)
class AlertKind:
    """An alert template; ``%d`` in the description is a placeholder for the user id."""

    alert_type: str
    severity: str
    description: str


# Five failures by one user in ten minutes raise an alert.
BRUTE_FORCE_RULE = Rule(threshold=5, lookback=600)
# Three brute-force alerts from one IP address in thirty minutes add it to the blacklist.
BLACKLIST_RULE = Rule(threshold=3, lookback=1800)

# These strings are stored in alerts and blacklist entries; dashboards and other tools match on them.
BRUTE_FORCE_ALERT = AlertKind(
    "Brute Force Login Attempt",
    "high",
    "Multiple failed logins detected for user_id=%d",
)
SCAN_ALERT = AlertKind(
    "Brute Force (Scan)", "medium", "User %d has multiple failed attempts"
)
BLACKLIST_REASON = "Repeated brute force attacks"
