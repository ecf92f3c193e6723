"""Commune, département and organisation-id expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_code(c: Column, width: int = 5) -> Column:
    """Left-pad with zeros to ``width`` characters and cut to ``width``."""
    return F.lpad(c, width, "0")


def pad_code_uncut(c: Column, width: int = 5) -> Column:
    """Left-pad with zeros to ``width`` characters; longer codes stay whole."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def department_of(code: Column) -> Column:
    """The département of a commune code: its first two characters."""
    return F.substring(code, 1, 2)


def normalize_department(c: Column) -> Column:
    """All-digit départements lose leading zeros and are padded to two.

    ``013`` gives ``13``, ``4`` gives ``04`` and ``971`` gives ``97``;
    ``2A`` is kept as it is.
    """
    return F.when(
        c.rlike(r"^[0-9]+\z"), F.lpad(F.regexp_replace(c, "^0+", ""), 2, "0")
    ).otherwise(c)


def in_territory(code: Column, territory: Iterable[str]) -> Column:
    """True when the code's département is one of the territory's."""
    return department_of(code).isin(list(territory))


def classify_siren(
    siren: Column, prefixes: Mapping[str, str], other: str = "autre"
) -> Column:
    """Beneficiary kind from the first two digits of its organisation id."""
    head = F.substring(siren, 1, 2)
    kind = F.lit(other)
    for prefix, label in reversed(list(prefixes.items())):
        kind = F.when(head == prefix, F.lit(label)).otherwise(kind)
    return F.when(F.length(siren) >= 2, kind).otherwise(F.lit(other))


def commune_from_siren(siren: Column, layout: str = "published") -> Column:
    """Commune code encoded in a commune's SIREN.

    A commune's id is ``21``, the two département digits, ``0``, the three
    commune digits and a check digit. The ``published`` layout reads
    characters 3 to 7, which takes the ``0`` and drops the last commune
    digit (``211300553`` gives ``13005``); ``corrected`` reads characters 3
    and 4 followed by 6 to 8 (``13055``).
    """
    if layout == "published":
        return F.substring(siren, 3, 5)
    if layout == "corrected":
        return F.concat(F.substring(siren, 3, 2), F.substring(siren, 6, 3))
    raise ValueError(f"unknown id layout: {layout!r}")
