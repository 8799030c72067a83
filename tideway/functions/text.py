"""Text helpers used inside column expressions (all JVM-side, no Python per row)."""

from __future__ import annotations

import functools
import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "<NA>"


@functools.cache
def _normal_forms() -> dict[str, str]:
    """Unicode NFKC of every character that it changes."""
    normal = {chr(i): unicodedata.normalize("NFKC", chr(i)) for i in range(128, sys.maxunicode + 1)}
    return {c: n for c, n in normal.items() if c != n}


@functools.cache
def single_folds() -> tuple[str, str]:
    """Every character that Unicode NFKC turns into one ASCII character, and those ASCII characters."""
    pairs = {c: n for c, n in _normal_forms().items() if len(n) == 1 and n.isascii()}
    return "".join(pairs), "".join(pairs.values())


@functools.cache
def spelled_out() -> dict[str, str]:
    """Every character that Unicode NFKC turns into several with ASCII among them, such as a ligature."""
    return {c: n for c, n in _normal_forms().items() if len(n) > 1 and any(map(str.isascii, n))}


@functools.cache
def accented() -> str:
    """A pattern for an ASCII letter with a separate accent, which Unicode NFKC joins to one letter that is not ASCII."""
    letters: dict[str, str] = {}
    for i in range(128, sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(i))
        if len(parts) == 2 and parts[0].isascii() and unicodedata.normalize("NFC", parts) == chr(i):
            letters[parts[1]] = letters.get(parts[1], "") + parts[0]
    return "|".join(f"[{''.join(map(re.escape, base))}]\\p{{Mn}}*?{accent}" for accent, base in letters.items())


def na(c: Column, sentinel: str = NA) -> Column:
    """NULL where the export wrote its missing-value sentinel."""
    return F.nullif(c, F.lit(sentinel))


def fold(c: Column) -> Column:
    """Case- and width-insensitive form of a tag, for tests whether it contains an ASCII text.

    What is ASCII after Unicode NFKC is so here, in lower case: full-width
    and other variants of a character become that character, ligatures are
    spelled out, and a letter with an accent of its own is no longer ASCII.
    """
    spelled = F.create_map(*[F.lit(x) for pair in spelled_out().items() for x in pair])
    letters = F.regexp_extract_all(F.translate(c, *single_folds()), F.lit("(?s)."), F.lit(0))
    wide = F.array_join(F.transform(letters, lambda x: F.coalesce(F.try_element_at(spelled, x), x)), "")
    return F.lower(F.when(c.rlike(r"[^\x00-\x7F]"), F.regexp_replace(wide, accented(), "\ufffd")).otherwise(c))


def contains_ci(c: Column, needle: str) -> Column:
    """Case-insensitive, width-insensitive substring test; NULL when `c` is NULL."""
    return F.contains(fold(c), F.lit(needle.lower()))


def starts_with_any(c: Column, prefixes: tuple[str, ...]) -> Column:
    cond = None
    for p in prefixes:
        t = c.startswith(p)
        cond = t if cond is None else (cond | t)
    return cond


def lookup(c: Column, mapping: dict) -> Column:
    """Exact-match lookup into a small fixed map; NULL when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)
