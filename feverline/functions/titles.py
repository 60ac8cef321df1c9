"""Decode page titles, identify non-article pages and normalize series names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    locate,
    lower,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from feverline.functions.columns import ColumnOrName, as_column
from feverline.functions.selectors import any_of

# Wiki namespaces whose pages are not articles.
NAMESPACES = """
    Media Special Talk User User_talk Project Project_talk File File_talk MediaWiki MediaWiki_talk
    Template Template_talk Help Help_talk Category Category_talk Portal Wikipedia Wikipedia_talk
""".split()

# File extensions that identify requests for images or text files.
FILE_TYPES = ["jpg", "gif", "png", "JPG", "GIF", "PNG", "txt", "ico", "svg"]

# High-traffic pages that do not reflect reader interest in a topic.
BLACKLIST = [
    "404_error/",
    "Main_Page",
    "Hypertext_Transfer_Protocol",
    "Favicon.ico",
    "Search",
]

PROJECT_PREFIX_LENGTH = len("en-")


def percent_decode(text: ColumnOrName) -> Column:
    """URL-decode text (``+`` as a space, ``%XX`` as UTF-8) without failing on malformed input.

    An unescaped ``%`` is preserved and invalid bytes become U+FFFD. Most titles contain no ``%``
    and skip the regular expressions.
    """
    text = as_column(text)
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM replaces an encoded surrogate as a whole; Unicode recommends one U+FFFD per byte.
    escaped = regexp_replace(escaped, "%[Ee][Dd](?=%[ABab])", "%FF")
    plus_decoded = replace(text, lit("+"), lit(" "))
    return when(text.contains("%"), url_decode(escaped)).otherwise(plus_decoded)


def decode_title(raw_title: ColumnOrName) -> Column:
    """URL-decode a requested title once and strip its section anchor."""
    return substring_index(percent_decode(raw_title), "#", 1)


def title_key(decoded_title: ColumnOrName, decode_again: bool = True) -> Column:
    """Return the lowercase grouping key used to count a page's views.

    Decoding again merges double-encoded variants, but also turns a literal ``+`` into a
    space.
    """
    return lower(percent_decode(decoded_title) if decode_again else decoded_title)


def title_rejection_reason(
    decoded_title: ColumnOrName, loose_extensions: bool = True
) -> Column:
    """Return the first matching rejection reason, or null if the page is an article.

    With ``loose_extensions``, a file extension matches anywhere after the first character, which
    also rejects ``Silicon``. This is the default for consistency with existing daily totals.
    """
    title = as_column(decoded_title)
    in_namespace = title.contains(":") & substring_index(title, ":", 1).isin(NAMESPACES)
    reason = (
        when(in_namespace, "namespace")
        .when((title >= "a") & (title < "{"), "lower_case")
        .when(any_of(title.endswith(f".{ext}") for ext in FILE_TYPES), "file_suffix")
    )
    if loose_extensions:
        ext_matches = (
            title.contains(ext) & (locate(ext, title, 2) > 0) for ext in FILE_TYPES
        )
        reason = reason.when(any_of(ext_matches), "file_word")
    return reason.when(title.contains(" "), "has_space").when(
        title.isin(BLACKLIST), "blacklisted"
    )


def strip_project_prefix(series_name: ColumnOrName) -> Column:
    """Map an archive series to its weekly feed name: ``en-Fever`` to ``fever``; ``en`` is unchanged."""
    name = as_column(series_name)
    article = lower(substr(name, lit(PROJECT_PREFIX_LENGTH + 1)))
    return when(length(name) >= PROJECT_PREFIX_LENGTH, article).otherwise(name)
