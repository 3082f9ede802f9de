"""Column expressions for usernames, IP addresses and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def name_key(name: str) -> Column:
    """Return a case- and accent-insensitive key for comparing, grouping and joining names."""
    return F.collate(name, "UNICODE_CI_AI")


def subnet(ip_col: str) -> Column:
    """Return ``a.b.c.0/24`` for a canonical IPv4 address, or ``other`` for any other string."""
    network = F.concat(F.substring_index(ip_col, ".", 3), F.lit(".0/24"))
    return F.when(F.col(ip_col).rlike(_IPV4), network).otherwise("other")


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none is."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))
