"""Text expressions: title keys, category names, printed lists and URL encoding.

All are native Spark expressions, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def trim_space(x: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_c(x), r"^\s+|\s+$", "")


def upper_first(x: Column | str) -> Column:
    """Upper-case the first character; the rest is unchanged."""
    col = _c(x)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))


def article_title(article: Column | str) -> Column:
    """Page title of a view-log article: every ``_`` becomes a space, nothing else changes."""
    return F.replace(_c(article), F.lit("_"), F.lit(" "))


def canonical_category(category: Column | str) -> Column:
    """Canonical ``Category:Name`` form of a category link.

    Outer white space is trimmed; a leading ``category:`` in any letter case becomes
    ``Category:``; ``_`` becomes a space; the first character after the prefix is
    upper-cased. NULL stays NULL.
    """
    trimmed = trim_space(category)
    has_prefix = F.lower(F.substring(trimmed, 1, 9)) == F.lit("category:")
    name = F.when(has_prefix, F.substring(trimmed, 10, 1 << 30)).otherwise(trimmed)
    name = upper_first(F.replace(name, F.lit("_"), F.lit(" ")))
    return F.when(has_prefix, F.concat(F.lit("Category:"), name)).otherwise(name)


def python_str_repr(s: Column | str) -> Column:
    """The text Python's ``repr`` gives for a string.

    Single quotes unless the text holds ``'`` and no ``"``; backslashes, the chosen quote
    and tab, line feed and carriage return are escaped as Python escapes them. Other
    characters Python counts as non-printable (other control and format characters) are
    written as they are, where Python would write ``\\x..``/``\\u..`` escapes.
    """
    col = _c(s)
    escaped = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit("\t"), F.lit("\\t"))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\n"))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    use_double = F.contains(col, F.lit("'")) & ~F.contains(col, F.lit('"'))
    return F.when(use_double, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def python_list_repr(items: Column | str) -> Column:
    """Python 3's printed form of a list of strings; the text ``None`` for NULL."""
    col = _c(items)
    body = F.array_join(F.transform(col, python_str_repr), ", ")
    return F.when(col.isNull(), F.lit("None")).otherwise(F.concat(F.lit("["), body, F.lit("]")))


def percent_encode(s: Column | str, space_as_plus: bool = False) -> Column:
    """UTF-8 percent-encoding of every byte outside ``A-Z a-z 0-9 - . _ ~``, upper-case hex.

    Built on ``url_encode`` (form encoding), whose output differs only in ``*``, ``~`` and
    the space; with ``space_as_plus`` a space is written ``+`` as in a query string.
    """
    enc = F.url_encode(_c(s))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    if not space_as_plus:
        enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    return enc


NAMESPACES = ("Talk", "User", "Category", "File", "Template")


def namespace(title: Column | str) -> Column:
    """Namespace of a title: the text before its first ``:`` when that text is one of
    ``Talk``, ``User``, ``Category``, ``File`` or ``Template``; otherwise ``main``."""
    prefix = F.substring_index(_c(title), ":", 1)
    has_colon = F.contains(_c(title), F.lit(":"))
    return F.when(has_colon & prefix.isin(*NAMESPACES), prefix).otherwise(F.lit("main"))
