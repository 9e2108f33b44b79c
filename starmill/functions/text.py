"""Text expressions: trimming, code vocabularies and key normalisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip U+0020 spaces at both ends; tabs, CR and other white space stay.

    Spark's ``trim`` removes only the space character, which is exactly the
    warehouse rule, so no regular expression is needed.
    """
    return F.trim(_col(c))


def map_codes(c: ColumnOrName, mapping: Mapping[str, Sequence[str]], default: str = "n/a") -> Column:
    """Closed vocabulary: look up the trimmed, upper-cased value.

    ``mapping`` maps each output label to the codes that produce it.  Any
    other value, blank or NULL gives ``default``.
    """
    key = F.upper(F.trim(_col(c)))
    expr = None
    for label, codes in mapping.items():
        cond = key.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def map_aliases(c: ColumnOrName, mapping: Mapping[str, Sequence[str]], blank: str = "n/a") -> Column:
    """Open vocabulary: known aliases map to a label, blank or NULL to ``blank``,
    anything else passes through trimmed with its case and accents kept."""
    raw = _col(c)
    trimmed = F.trim(raw)
    key = F.upper(trimmed)
    expr = F.when(raw.isNull() | (trimmed == F.lit("")), F.lit(blank))
    for label, aliases in mapping.items():
        expr = expr.when(key.isin(list(aliases)), F.lit(label))
    return expr.otherwise(trimmed)


def strip_marker(c: ColumnOrName, marker: str = "NAS", *, anchored: bool = False) -> Column:
    """Drop the first ``len(marker)`` characters when the value holds ``marker``.

    By default the marker may appear anywhere (case ignored) and the leading
    characters are still the ones removed, as the source system's loader
    does; ``anchored=True`` only strips a true prefix.
    """
    raw = _col(c)
    upper = F.upper(raw)
    cond = upper.startswith(marker.upper()) if anchored else upper.contains(marker.upper())
    return F.when(cond, F.substring(raw, len(marker) + 1, 1 << 30)).otherwise(raw)


def normalize_key(c: ColumnOrName, remove: str = "-") -> Column:
    """Upper-case a customer number and remove every ``remove`` character."""
    return F.replace(F.upper(_col(c)), F.lit(remove), F.lit(""))


def join_key(c: ColumnOrName) -> Column:
    """Comparison form of a string key: case and trailing spaces ignored."""
    return F.upper(F.rtrim(_col(c)))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; a NULL part reads as empty."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))
