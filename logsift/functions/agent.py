"""Browser, operating-system and device labels of a user-agent string.

Each label comes from an ordered rule table: the first rule that matches
wins, and an agent no rule matches is ``Other``.  A NULL, empty or ``-``
agent is ``Other`` three times.  The tables are plain data, so a caller
can pass a table of their own to :func:`classify`.

A rule is ``(label, kind, pattern)``:

* ``contains`` / ``startswith``: a literal test, cheap and codegen friendly;
* ``regex``: a Java regular expression searched anywhere in the agent;
* ``extract``: the label is group 1 of the regex when it matches.

Order carries the meaning.  Browsers that build on Chrome (Electron, Whale,
Edge, Opera, Samsung Internet, the iOS wrappers, web views) come before
Chrome, and Chrome before Safari, whose token every Chrome agent also has.
iOS comes before Mac OS X, because iPhone agents say "like Mac OS X", and
Android and Chrome OS come before Linux.  An automated-client token beats
every device token, so a crawler dressed as desktop Chrome is a ``Server``.
A bare ``iOS`` or ``Linux`` makes neither a phone nor a computer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str | None, str, str]

OTHER = "Other"

# Device classes in the order they are tested.
DEVICE_CLASSES = ("Server", "Tablet", "Phone", "Computer", "Other")

# Browser names the curation job keeps; 'Other' is allowed, Electron is not.
ALLOWED_BROWSERS = (
    "Chrome",
    "Chrome iOS",
    "Chrome WebView",
    "Edge",
    "Firefox",
    "Firefox iOS",
    "IE",
    "Opera",
    "Other",
    "Outlook",
    "Outlook-iOS",
    "Safari",
    "Safari UI/WKWebView",
    "Samsung Internet",
    "Whale",
)

BROWSER_RULES: tuple[Rule, ...] = (
    ("Electron", "contains", "Electron/"),
    ("Whale", "contains", "Whale/"),
    ("Edge", "regex", r"Edg(?:e|A|iOS)?/"),
    ("Opera", "regex", r"OPR/|Opera"),
    ("Samsung Internet", "contains", "SamsungBrowser/"),
    ("Chrome iOS", "contains", "CriOS/"),
    ("Firefox iOS", "contains", "FxiOS/"),
    ("Outlook-iOS", "startswith", "Outlook-iOS/"),
    ("Outlook", "regex", r"Microsoft Outlook|Outlook/"),
    ("Chrome WebView", "regex", r"; wv\).*Chrome/"),
    ("Chrome", "regex", r"Chrome/|CrMo/"),
    ("Firefox", "contains", "Firefox/"),
    ("IE", "regex", r"Trident/|MSIE "),
    ("Safari", "contains", "Safari/"),
    ("Safari UI/WKWebView", "regex", r"(?:iPhone|iPad|iPod).*AppleWebKit/"),
    (None, "extract", r"([A-Za-z][A-Za-z0-9_-]*[Bb]ot)(?:/|;|\)| |\z)"),
    ("Java", "startswith", "Java/"),
    ("curl", "startswith", "curl/"),
    ("Python Requests", "startswith", "python-requests/"),
    ("Apache-HttpClient", "startswith", "Apache-HttpClient/"),
)

OS_RULES: tuple[Rule, ...] = (
    ("Windows", "contains", "Windows"),
    ("iOS", "regex", r"iPhone|iPad|iPod|CPU OS |\AOutlook-iOS/|\AiOS/"),
    ("Chrome OS", "contains", "CrOS"),
    ("Android", "contains", "Android"),
    ("Mac OS X", "regex", r"Mac OS X|Macintosh"),
    ("OpenBSD", "contains", "OpenBSD"),
    ("BlackBerry OS", "regex", r"BlackBerry|BB10"),
    ("Linux", "contains", "Linux"),
)

DEVICE_RULES: tuple[Rule, ...] = (
    (
        "Server",
        "regex",
        r"(?i)bot\b|crawl|spider|slurp|fetcher|bingpreview|facebookexternalhit|\Ajava/",
    ),
    ("Tablet", "regex", r"iPad|Tablet|Kindle|Silk/|Android(?!.*Mobile)"),
    ("Phone", "regex", r"iPhone|iPod|Mobile|Android|\AOutlook-iOS/|Windows Phone|BlackBerry|Opera Mini"),
    ("Computer", "regex", r"Windows NT|Macintosh|X11|CrOS|Windows 9|Windows XP"),
)


def _test(agent: Column, kind: str, pattern: str) -> Column:
    if kind == "contains":
        return agent.contains(pattern)
    if kind == "startswith":
        return agent.startswith(pattern)
    if kind in ("regex", "extract"):
        return agent.rlike(pattern)
    raise ValueError(f"unknown rule kind {kind!r}")


def classify(agent: Column, rules: Sequence[Rule], default: str = OTHER) -> Column:
    """First matching rule's label; ``default`` when none matches or NULL."""
    chain = None
    for label, kind, pattern in rules:
        value = F.regexp_extract(agent, pattern, 1) if kind == "extract" else F.lit(label)
        test = _test(agent, kind, pattern)
        chain = F.when(test, value) if chain is None else chain.when(test, value)
    if chain is None:
        return F.lit(default)
    return chain.otherwise(F.lit(default))


def browser(agent: Column, rules: Sequence[Rule] = BROWSER_RULES) -> Column:
    """Browser family without a 'Mobile' qualifier, e.g. Mobile Safari is Safari."""
    return classify(agent, rules)


def operating_system(agent: Column, rules: Sequence[Rule] = OS_RULES) -> Column:
    """OS family without a version."""
    return classify(agent, rules)


def device(agent: Column, rules: Sequence[Rule] = DEVICE_RULES) -> Column:
    """Server, Tablet, Phone, Computer or Other."""
    return classify(agent, rules)


def agent_labels(agent: Column) -> Column:
    """STRUCT<browser, os, device> of one agent."""
    return F.struct(
        browser(agent).alias("browser"),
        operating_system(agent).alias("os"),
        device(agent).alias("device"),
    )
