"""URL canonicalisation. URLs are represented as ``.<host>#<path>``."""

import re
import string
import unicodedata
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.kernels.arrays import decode_texts

TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# The characters that mean the same with and without percent-encoding (RFC 3986, section 2.3).
_UNRESERVED = frozenset(string.ascii_letters + string.digits + "-._~")

_PERCENT_ESCAPE = re.compile("%([0-9A-Fa-f]{2})")
_PORT = re.compile(r":[0-9]*\Z")
_MAYBE_NON_CANONICAL_PATTERN = r"%|^[^#]*[@:\x{80}-\x{10FFFF}]|\.#|#$|/[./]"


def canonicalise_host(authority: str) -> str:
    """Return the percent-decoded, NFKC-normalised host without userinfo, port or trailing dots."""
    host = unquote(_PORT.sub("", authority.rpartition("@")[2]))
    host = unicodedata.normalize("NFKC", host).translate(TO_LOWER_CASE)
    return host.rstrip(".").replace("#", "%23")


def canonicalise_path(path: str) -> str:
    """Normalise percent-encoding, drop empty segments and resolve ``.`` and ``..`` segments."""
    *segments, filename = _PERCENT_ESCAPE.sub(_normalise_escape, path).split("/")
    if filename in (".", ".."):
        segments, filename = [*segments, filename], ""
    resolved = []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    return "/".join(["", *resolved, filename])


def canonicalise_urls(urls: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the row indices and canonical forms of the few URLs that may be non-canonical."""
    may_change = pc.match_substring_regex(urls, _MAYBE_NON_CANONICAL_PATTERN)
    parts = (url[1:].split("#") for url in decode_texts(urls.filter(may_change)))
    canonical_urls = [
        f".{canonicalise_host(host)}#{canonicalise_path(path)}" for host, path in parts
    ]
    return pc.indices_nonzero(may_change).to_numpy(), pa.array(
        canonical_urls, pa.string()
    )


def _normalise_escape(escape: re.Match) -> str:
    character = chr(int(escape[1], 16))
    return character if character in _UNRESERVED else escape[0].upper()
