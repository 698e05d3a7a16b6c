"""Text tokenising and line formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and underscore; anything else separates words,
# so accented letters split words ('café' gives 'caf'). Java's \W is exactly
# [^a-zA-Z_0-9] unless Unicode classes are switched on, and its built-in class splits
# markedly faster than the spelled-out set.
NON_WORD = r"\W+"


def words(text: Column) -> Column:
    """Lower-cased words of ``text`` as an array (empty tokens dropped)."""
    return F.array_remove(F.split(F.lower(text), NON_WORD, -1), "")


def space_tokens(text: Column) -> Column:
    """Tokens split on the single space character, keeping case and punctuation.

    Empty tokens from leading or repeated spaces are kept; trailing ones are dropped, so
    a text of only spaces has no token. The empty text is one empty token. Spaces before a final line break are not trailing.
    """
    body = F.regexp_replace(text, r" +\z", "")
    return F.when((body == "") & (text != ""), F.array().cast("array<string>")).otherwise(F.split(body, " ", -1))


def tuple_line(*cols: Column) -> Column:
    """'(a,b,...)' line for a row; a null gives an empty field."""
    return F.concat(F.lit("("), csv_line(*cols), F.lit(")"))


def csv_line(*cols: Column) -> Column:
    """'a,b,...' line for a row; a null gives an empty field."""
    return F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
