"""Text keys: plain game names, excluded categories, natural sort order and name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stream categories that are not games; compared after trimming and lower-casing.
NON_GAME_CATEGORIES = (
    "just chatting", "i'm only sleeping", "music", "asmr", "talk shows & podcasts",
    "science & technology", "always on", "special events", "sports", "retro", "djs", "art",
)

# A plain name: one or more ASCII letters, digits and spaces, nothing else (\A and \z also refuse a
# trailing newline, which $ would let through).
PLAIN_NAME_PATTERN = r"\A[a-zA-Z0-9 ]+\z"


def is_plain_name(name: Column, pattern: str = PLAIN_NAME_PATTERN) -> Column:
    return F.coalesce(name.rlike(pattern), F.lit(False))


def is_game_category(name: Column, excluded: tuple[str, ...] = NON_GAME_CATEGORIES) -> Column:
    """False for the non-game categories and for NULL names."""
    return F.coalesce(~F.lower(F.trim(name)).isin(*excluded), F.lit(False))


def natural_key(name: Column) -> Column:
    """A locale-free natural sort key.

    The lower-cased name is cut into maximal runs of ASCII digits and of other text. Each run becomes
    ``(kind, digits, text)``: digit runs have kind 0 and compare by the length and then the digits of
    the number without leading zeros (numeric order at any length); text runs have kind 1 and compare
    by code point (Spark orders strings by UTF-8 bytes, which is code-point order). Arrays compare
    run by run, so ``game 2`` sorts before ``game 10``. NULL for a NULL name.
    """
    runs = F.regexp_extract_all(F.lower(name), F.lit(r"[0-9]+|[^0-9]+"), 0)

    def run_key(run: Column) -> Column:
        number = F.regexp_replace(run, r"^0+", "")
        is_digits = run.rlike(r"^[0-9]")
        return F.struct(
            F.when(is_digits, F.lit(0)).otherwise(F.lit(1)).alias("kind"),
            F.when(is_digits, F.length(number)).otherwise(F.lit(0)).alias("digits"),
            F.when(is_digits, number).otherwise(run).alias("text"),
        )

    return F.when(name.isNotNull(), F.transform(runs, run_key))


def match_name(name: Column) -> Column:
    """A loose matching form of a game name: lower case, trademark signs dropped, spaces collapsed."""
    cleaned = F.regexp_replace(F.lower(name), "[™®©]", "")
    cleaned = F.regexp_replace(cleaned, r"[^\p{L}\p{N}]+", " ")
    return F.nullif(F.trim(cleaned), F.lit(""))


def name_key(name: Column) -> Column:
    """A close matching form of a game name: trademark signs dropped, gaps made one space, lower case; NULL if empty."""
    plain = F.regexp_replace(F.regexp_replace(name, "[™®©]", ""), r"[ \t\r\n]+", " ")
    return F.nullif(F.lower(F.trim(plain)), F.lit(""))
