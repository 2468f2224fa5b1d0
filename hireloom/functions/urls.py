"""URL validation and normalization."""

from hireloom.functions.text import regex_extract, matches, regex_replace

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+"
_USER = r"(?:[^/?#@]*+@)*+"
_HOST = r"(?:\[[^\]/?#]*+\]|[^/?#:@\s]++)"


def has_host(url: str) -> str:
    """Check whether the URL starts with ``scheme://host``."""
    return matches(url, f"^{_SCHEME}://{_USER}{_HOST}")


def is_web_url(url: str) -> str:
    return matches(url, "(?i)^https?://")


def url_key(url: str) -> str:
    """Normalize a URL to a key for its page by removing the fragment and one trailing slash."""
    return regex_replace(f"substring_index({url}, '#', 1)", r"/\z", "")


def extract_host(url: str) -> str:
    """Extract the lowercase host and any non-default port, or null if there is no host."""
    origin = (
        f"lower({regex_extract(url, rf'^{_SCHEME}://{_USER}{_HOST}(?::[0-9]++)?', 0)})"
    )
    without_default_port = regex_replace(
        origin, r"^(?:(http://.*):80|(https://.*):443)\z", "$1$2"
    )
    return regex_replace(without_default_port, f"^{_SCHEME}://{_USER}", "")
