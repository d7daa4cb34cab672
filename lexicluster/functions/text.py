"""Text cleaning and tokenising as built-in Spark column expressions.

All of these run inside whole-stage code generation on the JVM; none of them
calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive cleaning: Unicode letters (category L), Unicode
# numbers (category N), underscore, and the white space space, tab, line
# feed, carriage return and form feed.  Everything else is deleted, so
# punctuation inside a word fuses it ("didn't" -> "didnt").  Java's \p{L}
# and \p{N} are Unicode-aware, unlike \w, which is ASCII-only.
NOT_WORD_OR_SPACE = r"[^\p{L}\p{N}_ \t\n\r\f]"

# The white space a cleaned text is split at.
WHITE_SPACE_RUN = r"[ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_special(text: Column | str) -> Column:
    """Delete every character that is not a letter, number, underscore or white space."""
    return F.regexp_replace(_col(text), NOT_WORD_OR_SPACE + "+", "")


def lowercase(text: Column | str) -> Column:
    """Lower-case character by character: sigma has one form, and no letter turns into two."""
    one_form = F.replace(F.replace(_col(text), F.lit("\u03a3"), F.lit("\u03c3")), F.lit("\u0130"), F.lit("i"))
    return F.lower(one_form)


def clean_text(text: Column | str) -> Column:
    """strip_special, then lowercase."""
    return lowercase(strip_special(text))


def tokenize(text: Column | str) -> Column:
    """Split at runs of white space; no empty tokens; null text gives []."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), WHITE_SPACE_RUN)
    return F.array_remove(parts, "")


def tokenize_keep_empty(text: Column | str) -> Column:
    """Split at every single space, keeping leading and inner empty tokens.

    Trailing empty tokens are removed, except that an empty line yields one
    empty token.  Tabs stay inside tokens.  Null text gives null.
    """
    c = _col(text)
    # Dropping the trailing spaces before the split removes exactly the
    # trailing empty tokens.  A line of spaces only has nothing but trailing
    # empty tokens, so it gives [].
    trimmed = F.regexp_replace(c, r" +\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def seed_order_key(seed: int, doc_id: Column | str) -> Column:
    """Hex MD5 of '<seed>:<doc_id>', the partition-independent sampling order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(doc_id).cast("string")))
