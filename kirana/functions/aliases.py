"""Canonicalisation of free-text labels through a spelling dictionary.

The dictionary is a small table of (domain, alias, canonical, priority). A
value is trimmed and lower-cased; an exact alias hit gives its canonical
name, otherwise the first alias by priority that occurs anywhere in the value
wins. The aliases form a trie, so a look-up costs as much with six thousand of
them as with sixty. Orders repeat few spellings, so each one is looked up once
for every batch of rows, with no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.text import strip_ws, title_case


@dataclass(frozen=True)
class AliasDictionary:
    """Aliases of one domain in priority order: (alias, canonical) pairs."""

    domain: str
    entries: tuple

    @classmethod
    def from_table(cls, alias_map: DataFrame, domain: str) -> "AliasDictionary":
        """Load one domain of the alias table."""
        return load_dictionaries(alias_map, [domain])[domain]

    @classmethod
    def from_rows(cls, domain: str, rows) -> "AliasDictionary":
        """Build from (alias, canonical, priority) rows; first alias spelling wins."""
        seen = {}
        for alias, canonical, priority in sorted(rows, key=lambda r: (r[2], r[0])):
            key = alias.lower()
            if key not in seen:
                seen[key] = canonical
        return cls(domain, tuple(seen.items()))


def load_dictionaries(alias_map: DataFrame, domains) -> dict:
    """Collect the alias table once and split it by domain."""
    rows = (alias_map.where(F.col("domain").isin(*domains))
            .select("domain", "alias", "canonical", "priority")
            .where(F.col("alias").isNotNull() & F.col("canonical").isNotNull()).collect())
    out = {}
    for d in domains:
        mine = [(r["alias"], r["canonical"], r["priority"] if r["priority"] is not None else 1 << 30)
                for r in rows if r["domain"] == d]
        out[d] = AliasDictionary.from_rows(d, mine)
    return out


def alias_trie(aliases: list[str]) -> dict:
    """Nested characters of the aliases; the key ``""`` holds the place of an alias that ends there."""
    root = {}
    for place, alias in enumerate(aliases):
        node = root
        for char in alias:
            node = node.setdefault(char, {})
        node.setdefault("", place)
    return root


def first_alias_within(text: str, trie: dict) -> int | None:
    """The lowest place of an alias that occurs anywhere in ``text``."""
    found = [trie[""]] if "" in trie else []
    for start in range(len(text)):
        node = trie
        for char in text[start:]:
            node = node.get(char)
            if node is None:
                break
            if "" in node:
                found.append(node[""])
    return min(found, default=None)


def canonicalize(key: Column, aliases: AliasDictionary, substring: bool = True):
    """Return ``(canonical, hit)`` for a normalised lower-case ``key`` column.

    ``hit`` is ``'exact'``, ``'substring'`` or null when nothing matched.
    """
    exact, names = dict(aliases.entries), [canonical for _, canonical in aliases.entries]
    trie = alias_trie(list(exact)) if substring else {}

    def look_up(text: str | None) -> dict:
        if text in exact:
            return {"canonical": exact[text], "hit": "exact"}
        place = None if text is None else first_alias_within(text, trie)
        return {"canonical": None, "hit": None} if place is None else {"canonical": names[place], "hit": "substring"}

    @F.arrow_udf("canonical string, hit string")
    def match(keys: pa.Array) -> pa.Array:
        spellings = keys.dictionary_encode("encode")
        found = pa.array([look_up(text) for text in spellings.dictionary.to_pylist()],
                         pa.struct([("canonical", pa.string()), ("hit", pa.string())]))
        return found.take(spellings.indices)

    found = match(key)
    return found["canonical"], found["hit"]


def city_key(raw: Column) -> Column:
    """Lookup form of a city: separators to spaces, trimmed, lower-case."""
    return F.lower(strip_ws(F.regexp_replace(raw, r"[/\\|]", " ")))


def label_key(raw: Column) -> Column:
    """Lookup form of a category or payment label: trimmed, lower-case."""
    return F.lower(strip_ws(raw))


def clean_city_value(raw: Column, aliases: AliasDictionary, substring: bool = True,
                     key: Column | None = None):
    """Canonical city and whether the value was standardised.

    Slashes, backslashes and vertical bars become spaces before matching.
    Null is ``Unknown``; no match keeps the trimmed original in title case.
    An exact hit counts as standardised when the raw value differs from the
    canonical by more than case (surrounding padding counts as a difference).
    """
    key = city_key(raw) if key is None else key
    canonical, hit = canonicalize(key, aliases, substring)
    value = (F.when(raw.isNull(), F.lit("Unknown"))
             .otherwise(F.coalesce(canonical, strip_ws(title_case(raw)))))
    standardized = (F.when(hit == "substring", F.lit(True))
                    .when(hit == "exact", F.lower(raw) != F.lower(canonical))
                    .otherwise(F.lit(False)))
    return value, standardized


def clean_category_value(raw: Column, aliases: AliasDictionary, substring: bool = True,
                         key: Column | None = None):
    """Canonical category; null is ``Other``; no match is the title-cased original."""
    key = label_key(raw) if key is None else key
    canonical, hit = canonicalize(key, aliases, substring)
    value = (F.when(raw.isNull(), F.lit("Other"))
             .otherwise(F.coalesce(canonical, strip_ws(title_case(raw)))))
    standardized = (F.when(hit == "substring", F.lit(True))
                    .when(hit == "exact", key != F.lower(canonical))
                    .otherwise(F.lit(False)))
    return value, standardized


def clean_payment_value(raw: Column, aliases: AliasDictionary, substring: bool = True,
                        key: Column | None = None):
    """Canonical payment method; null, empty and unmatched are ``Other``."""
    key = label_key(raw) if key is None else key
    canonical, hit = canonicalize(key, aliases, substring)
    value = F.coalesce(canonical, F.lit("Other"))
    standardized = (F.when(hit == "substring", F.lit(True))
                    .when(hit == "exact", key != F.lower(canonical))
                    .otherwise(F.lit(False)))
    return value, standardized
