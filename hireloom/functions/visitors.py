"""Visitor attributes derived from a request's user agent and IP address, generalized for anonymity.

Functions that take ``user_agent`` expect it in lowercase.
"""

from hireloom.functions.sql import case_when
from hireloom.functions.text import contains_any, matches, non_empty, whole_word_pattern

# Keywords that identify crawlers, link scanners and chat previews. Matched as whole words only.
BOT_KEYWORDS = (
    "bot crawler spider preview scanner security headless curl wget slackbot discordbot "
    "facebookexternalhit whatsapp skypeuripreview linkedinbot googleimageproxy"
).split()

# User agent substrings for each category. Order matters: the first matching category is used.
DEVICES = {
    "tablet": ("tablet", "ipad"),
    "mobile": ("mobile", "iphone", "android"),
    "desktop": ("windows", "macintosh", "linux", "x11", "cros"),
}
BROWSERS = {
    "edge": ("edg/",),
    "opera": ("opr/", "opera"),
    "chrome": ("chrome/",),
    "firefox": ("firefox/",),
    "safari": ("safari/",),
}
OPERATING_SYSTEMS = {
    "windows": ("windows",),
    "android": ("android",),
    "ios": ("iphone", "ipad", "ios"),
    "macos": ("mac os", "macintosh"),
    "linux": ("linux",),
}

_IPV4 = r"^\d++\.\d++\.\d++\.\d++\z"


def is_bot(user_agent: str) -> str:
    return matches(user_agent, whole_word_pattern(BOT_KEYWORDS))


def classified(user_agent: str, categories: dict[str, tuple[str, ...]]) -> str:
    """Return the first category with a substring found in the user agent, or ``unknown``."""
    return case_when(
        {
            name: contains_any(user_agent, substrings)
            for name, substrings in categories.items()
        },
        "unknown",
    )


def strip_ipv4_mapped_prefix(address: str) -> str:
    """Remove the ``::ffff:`` prefix that dual-stack servers add to IPv4 addresses."""
    return f"if(startswith({address}, '::ffff:'), substr({address}, 8), {address})"


def network_prefix(address: str) -> str:
    """Return the /24 network of an IPv4 address, the /64 network of an IPv6 address, or null otherwise."""
    ipv6_prefix = non_empty(
        f"array_join(slice(array_remove(split({address}, ':'), ''), 1, 4), ':')"
    )
    return f"""CASE WHEN {matches(address, _IPV4)} THEN substring_index({address}, '.', 3) || '.0/24'
                    WHEN contains({address}, ':') THEN {ipv6_prefix} || '::/64' END"""
