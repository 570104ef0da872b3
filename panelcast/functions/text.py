"""Name folding, slugs, denylist redaction, trigram sets and client keys, as Column expressions.

Everything here is a built-in Spark expression (``translate``, ``regexp_replace``,
array functions), so it runs inside whole-stage code generation with no Python
on the executors.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters whose canonical decomposition is not a base letter plus combining marks,
# folded by convention: ø→o, ł→l, đ→d, ß→ss, æ→ae, œ→oe (and their capitals).
EXTRA_FOLDS = {
    "ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D",
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
}

# Scripts with precomposed accented letters: Latin, Greek, Cyrillic and their extensions.
_FOLD_RANGES = ((0x00C0, 0x024F), (0x0370, 0x052F), (0x1E00, 0x1FFF))


def _build_fold_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: each precomposed letter maps to its base letter
    (canonical decomposition with combining marks dropped), derived from the Unicode database."""
    src, dst = [], []
    for lo, hi in _FOLD_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch in EXTRA_FOLDS:
                continue
            decomposed = unicodedata.normalize("NFD", ch)
            base = "".join(c for c in decomposed if not unicodedata.combining(c))
            if decomposed != ch and len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _build_fold_table()
_COMBINING = r"\p{M}"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def remove_accents(col) -> Column:
    """Map each accented letter to its base letter; keep other scripts as they are."""
    out = F.regexp_replace(_c(col), _COMBINING, "")
    out = F.translate(out, _FOLD_FROM, _FOLD_TO)
    for src, dst in EXTRA_FOLDS.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def normalize_name(col) -> Column:
    """Search key: ``lower(remove_accents(trim(name)))``."""
    return F.lower(remove_accents(F.trim(_c(col))))


def identity_key(col) -> Column:
    """Identity of an artist name: ``lower(trim(name))``, accents kept."""
    return F.lower(F.trim(_c(col)))


def require_pattern(pattern: str | None) -> str:
    if pattern is None or pattern == "":
        raise ValueError("a denylist pattern is required to decide which names are display-safe")
    return pattern


def matches_denylist(col, pattern: str) -> Column:
    """True when ``pattern`` matches anywhere in the raw name, ignoring case for all letters."""
    return F.coalesce(_c(col).rlike("(?iu)" + require_pattern(pattern)), F.lit(False))


def slug(id_col, name_norm_col, safe_col) -> Column:
    """The id and the name's runs of letters and digits, joined by '-'; 'artist' stands for a name
    without any, 'redacted' for an unsafe one."""
    words = F.regexp_extract_all(_c(name_norm_col), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    named = F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("artist")))
    shown = F.when(_c(safe_col), named).otherwise(F.array(F.lit("redacted")))
    return F.array_join(F.concat(F.array(_c(id_col).cast("string")), shown), "-")


def trigrams(col) -> Column:
    """Distinct trigrams of a text: lower-cased, split into runs of letters and digits,
    each padded with two spaces before and one after."""
    words = F.regexp_extract_all(F.lower(_c(col)), F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


def client_address(forwarded_for, real_ip) -> Column:
    """First forwarded address (trimmed) if non-empty, else the trimmed real IP, else 'unknown'."""
    first = F.trim(F.substring_index(_c(forwarded_for), ",", 1))
    return F.coalesce(F.nullif(first, F.lit("")), F.nullif(F.trim(_c(real_ip)), F.lit("")),
                      F.lit("unknown"))


def client_key(forwarded_for, real_ip, salt: str) -> Column:
    """Hex SHA-256 of ``salt:client``."""
    return F.sha2(F.concat(F.lit(salt + ":"), client_address(forwarded_for, real_ip)), 256)
