"""Sanitize column names for compatibility across file formats and ML libraries."""

import hashlib
import re
from collections import Counter
from collections.abc import Sequence

_UNSAFE_CHARACTER = re.compile(r"\W", re.ASCII)


def clean_name(name: str) -> str:
    """Remove all characters except ASCII letters, digits and underscores."""
    return _UNSAFE_CHARACTER.sub("", name)


def deduplicate_names(names: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Resolve case-insensitive name collisions by appending a suffix.

    The suffix is a hash of the name's key rather than a counter, so suffixed names keep their
    meaning when another colliding name is added later.
    """
    name_counts = Counter(name.lower() for name in names)
    used_names = set(name_counts)
    unique_names = []
    for name, key in zip(names, keys, strict=True):
        unique_name = name
        if name_counts[name.lower()] > 1 or not name:
            suffix = "_" + hashlib.sha256(key.encode()).hexdigest()[:6]
            while unique_name.lower() in used_names:
                unique_name += suffix
            used_names.add(unique_name.lower())
        unique_names.append(unique_name)
    return unique_names


def digest(*parts: object) -> str:
    """Return a short hash of ``repr(parts)``, suitable for a directory name or label."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
