"""Matching and grouping by ad and campaign names."""

from __future__ import annotations

import re

from launchlens.functions.sqltext import literal

# Default name for unnamed ads; it does not identify a creative.
PLACEHOLDER_NAME = "untitled ad"

# Matches an escaped wildcard or backslash, any other escaped character, or a trailing backslash.
_ESCAPE_PATTERN = r"(?s)(\\[%_\\])|\\(.)|(\\)"


def like_pattern(filter_text: str) -> str:
    """Convert a name filter to a lowercase LIKE pattern that matches anywhere in a name.

    `*` and `%` match any sequence of characters and `_` matches one. A backslash escapes the next
    character, and a trailing backslash is literal. Backslashes before ordinary characters are
    removed because Spark rejects them.
    """
    normalized = f"replace(lower({filter_text}), '*', '%')"
    return f"concat('%', regexp_replace({normalized}, r'{_ESCAPE_PATTERN}', '$1$2$3$3'), '%')"


def name_matches(name: str, filter_text: str | None) -> str:
    """Match `name` against the filter, ignoring case. With no filter, even null names match."""
    if not filter_text:
        return "true"
    # Python equivalent of `like_pattern`. Spark must not constant-fold that expression, because
    # regexp_replace keeps state that is shared across threads.
    pattern = re.sub(_ESCAPE_PATTERN, r"\1\2\3\3", filter_text.replace("*", "%"))
    return f"(lower({name}) LIKE lower({literal(f'%{pattern}%')}))"


def creative_key(ad_name: str) -> str:
    """Lowercase and trim the ad name, returning null if the result is empty."""
    return f"nullif(trim(lower({ad_name})), '')"


def non_placeholder_creative_key(ad_name: str) -> str:
    """Return the `creative_key`, or null for the placeholder name."""
    return f"nullif({creative_key(ad_name)}, '{PLACEHOLDER_NAME}')"
