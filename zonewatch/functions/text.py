"""Place-name folding and other string rules, as native Spark expressions.

Accent removal follows Unicode compatibility decomposition (NFKD) followed by
dropping every non-ASCII character.  Spark has no NFKD function, so the
translation table is generated here from :mod:`unicodedata`: characters whose
decomposition keeps exactly one ASCII character map to it through
``translate``; Latin letters and ligatures that expand to several ASCII
letters are replaced explicitly; everything else that is not ASCII is
removed.  The whole rule runs inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Characters trimmed from the ends of names and values: brackets, quotes, blanks.
END_JUNK = r"""[\[\]'"\s]"""

# The phrase field teams prefix to zone names, with or without the accent.
ZONE_PHRASE = r"(?iu)zone de sant(?:e\u0301|[eé])\s*"

# Names in canonical form already, without the phrase.
CANONICAL_NAME = r"^(?!.*one De Sante)[A-Z][a-z]+(?:[ -][A-Z][a-z]+)*\z"

NOT_ASCII = r"[^\x00-\x7F]"


@lru_cache(maxsize=1)
def _nfkd_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(matching, replacement, expansions) derived from unicodedata."""
    matching, replacement, expansions = [], [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        ascii_part = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
        if len(ascii_part) == 1:
            matching.append(ch)
            replacement.append(ascii_part)
        elif len(ascii_part) > 1 and (cp < 0x0250 or 0xFB00 <= cp <= 0xFB06):
            expansions.append((ch, ascii_part))
    return "".join(matching), "".join(replacement), tuple(expansions)


def worked_out_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` that evaluates ``value`` once for a row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spell_out(c: Column) -> Column:
    """Expand ligatures to their ASCII letters and drop what is still not ASCII."""
    # One step for all pairs: Java leaves a method uncompiled that spells out each of them.
    pairs = F.array(*[F.struct(F.lit(ch).alias("ch"), F.lit(ascii_part).alias("ascii")) for ch, ascii_part in _nfkd_tables()[2]])
    out = F.reduce(pairs, c, lambda text, pair: F.replace(text, pair["ch"], pair["ascii"]))
    return F.regexp_replace(out, NOT_ASCII, "")


def strip_accents(c: Column) -> Column:
    """NFKD then drop non-ASCII: ``é`` -> ``e``, ``ß`` and ``œ`` disappear."""
    matching, replacement, _ = _nfkd_tables()
    # Plain ASCII text, the common case, skips the translation; few texts need more than that.
    rest = worked_out_once(F.translate(c, matching, replacement), lambda t: F.when(t.rlike(NOT_ASCII), _spell_out(t)).otherwise(t))
    return F.when(c.rlike(NOT_ASCII), rest).otherwise(c)


def trim_junk(c: Column) -> Column:
    """Trim brackets, quotes and blanks from both ends."""
    return F.regexp_replace(c, rf"^{END_JUNK}+|{END_JUNK}+$", "")


def drop_bom(c: Column) -> Column:
    """Remove a leading U+FEFF byte-order mark."""
    return F.regexp_replace(c, f"^{BOM}", "")


def title_case_runs(c: Column) -> Column:
    """Upper-case the first letter of every maximal run of ASCII letters and
    lower-case the rest, leaving every other character as it is
    (``BILI (BAS-UELE)`` -> ``Bili (Bas-Uele)``).

    ``initcap`` starts words only after spaces, so in texts with other marks a
    space is inserted after every non-letter, ``initcap`` applied, and the
    inserted spaces removed.
    """
    spaced = F.regexp_replace(c, "([^A-Za-z])", "$1 ")
    return F.when(c.rlike(r"^[A-Za-z ]*\z"), F.initcap(c)).otherwise(F.regexp_replace(F.initcap(spaced), "([^A-Za-z]) ", "$1"))


def fold_zone(c: Column, drop_phrase: bool = True) -> Column:
    """Canonical health-zone name.

    Drop a leading BOM, drop the ``zone de santé`` phrase, strip accents, trim
    brackets, quotes and blanks, then title-case letter runs.  ``NA`` in
    upper case and empty results are NULL; NULL stays NULL.  Most names are
    canonical already and skip all this.
    """
    s = drop_bom(c)
    if drop_phrase:
        s = F.regexp_replace(s, ZONE_PHRASE, "")
    folded = worked_out_once(worked_out_once(s, lambda name: trim_junk(strip_accents(name))),
                             lambda name: F.when(~name.isin("", "NA"), title_case_runs(name)))
    return F.when(c.rlike(CANONICAL_NAME), c).otherwise(folded)


def fold_word(c: Column) -> Column:
    """Lower-case, trim and strip accents (for status-word lookup)."""
    return F.trim(strip_accents(F.lower(c)))


def clean_field(c: Column) -> Column:
    """A header or name field: BOM removed, blanks trimmed."""
    return F.trim(drop_bom(c))


def file_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def sanitize_name(name: str) -> str:
    """Database-safe column name: lower-case, ``[^a-z0-9_]`` -> ``_``, runs of
    ``_`` collapsed, leading and trailing ``_`` removed."""
    import re

    out = re.sub(r"[^a-z0-9_]", "_", name.lower())
    out = re.sub(r"_+", "_", out)
    return out.strip("_")


def sanitize_name_col(c: Column) -> Column:
    """Column form of :func:`sanitize_name`."""
    s = F.regexp_replace(F.lower(c), r"[^a-z0-9_]", "_")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")
