"""Text normalisation expressions shared by the cleaners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# Runs of letters, or runs of anything else.
_LETTER_RUNS = r"(\p{L}+|[^\p{L}]+)"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, including tabs and no-break spaces."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def norm_key(c: Column) -> Column:
    """Trimmed, lower-cased form used for dictionary lookups."""
    return F.lower(strip_ws(c))


def title_case(c: Column) -> Column:
    """Title case by letter runs: 'navi-thane' -> 'Navi-Thane'.

    Each run of letters starts upper-case and continues lower-case; digits and
    punctuation separate runs. ``initcap`` only splits on white space.
    """
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))
