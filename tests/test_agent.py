"""Browser, OS and device labels of user agents.

The agent strings are short inventions modelled on common browsers, tools
and crawlers; they are made up for the test.
"""

from __future__ import annotations

from logsift.functions.agent import ALLOWED_BROWSERS, agent_labels

CATALOGUE = [
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/98.0.1.1 Safari/537.36", "Chrome", "Windows", "Computer"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/98.0.1.1 Safari/537.36 Edg/98.0.1.1", "Edge", "Windows", "Computer"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/98.0.1.1 Whale/3.1.1.1 Safari/537.36", "Whale", "Windows", "Computer"),
    ("Mozilla/5.0 (Windows NT 10.0; Trident/7.0; rv:11.0) like Gecko", "IE", "Windows", "Computer"),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:95.0) Gecko/20100101 Firefox/95.0", "Firefox", "Linux", "Computer"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15) (KHTML, like Gecko) Version/15.1 Safari/605.1", "Safari", "Mac OS X", "Computer"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/98.0.1.1 Safari/537.36 OPR/84.0.1.1", "Opera", "Windows", "Computer"),
    ("Microsoft Office/16.0 (Windows NT 10.0; Microsoft Outlook 16.0.1; Pro)", "Outlook", "Windows", "Computer"),
    ("Mozilla/5.0 (Linux; Android 12; SM-X1) SamsungBrowser/16.0 Chrome/92.0.1.1 Mobile Safari/537.36", "Samsung Internet", "Android", "Phone"),
    ("Mozilla/5.0 (Linux; Android 12; SM-X1; wv) Version/4.0 Chrome/98.0.1.1 Mobile Safari/537.36", "Chrome WebView", "Android", "Phone"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 15_1 like Mac OS X) AppleWebKit/605.1 Mobile/15E148", "Safari UI/WKWebView", "iOS", "Phone"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 15_1 like Mac OS X) CriOS/98.0.1.1 Mobile/15E148 Safari/604.1", "Chrome iOS", "iOS", "Phone"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 15_1 like Mac OS X) FxiOS/40.0 Mobile/15E148 Safari/605.1", "Firefox iOS", "iOS", "Phone"),
    ("Mozilla/5.0 (iPad; CPU OS 15_1 like Mac OS X) Version/15.1 Mobile/15E148 Safari/604.1", "Safari", "iOS", "Tablet"),
    ("Outlook-iOS/700.1.prod.iphone (4.1.0)", "Outlook-iOS", "iOS", "Phone"),
    ("Mozilla/5.0 (Windows NT 10.0) DemoChat/1.0 Chrome/91.0.1.1 Electron/13.1.1 Safari/537.36", "Electron", "Windows", "Computer"),
    ("Mozilla/5.0 (Windows NT 10.0; DemoBot/1.0) Chrome/80.0.1.1 Safari/537.36", "Chrome", "Windows", "Server"),
    ("Mozilla/5.0 (compatible; Googlebot/2.1)", "Googlebot", "Other", "Server"),
    ("Java/17.0.1", "Java", "Other", "Server"),
    ("Apache-HttpClient/4.5.13 (Java/17.0.1)", "Apache-HttpClient", "Other", "Other"),
    ("curl/8.0.1", "curl", "Other", "Other"),
    ("iOS/16.0 (20A1) dataaccessd/1.0", "Other", "iOS", "Other"),
    ("Zabbix", "Other", "Other", "Other"),
    ("Mozilla/5.0 (Linux; Android 12; SM-X9) AppleWebKit/537.36 Chrome/120.0.0.0 Safari/537.36", "Chrome", "Android", "Tablet"),
    ("Mozilla/5.0 (X11; CrOS x86_64 14541.0.0) AppleWebKit/537.36 Chrome/120.0.0.0 Safari/537.36", "Chrome", "Chrome OS", "Computer"),
    ("Mozilla/5.0 (X11; OpenBSD amd64; rv:109.0) Gecko/20100101 Firefox/115.0", "Firefox", "OpenBSD", "Computer"),
    ("-", "Other", "Other", "Other"),
    ("", "Other", "Other", "Other"),
    (None, "Other", "Other", "Other"),
]


def test_catalogue_labels(spark):
    df = spark.createDataFrame([(a,) for a, *_ in CATALOGUE], "ua string")
    got = df.select("ua", agent_labels(df.ua).alias("l")).select("ua", "l.*").collect()
    for (agent, browser, os_, device), row in zip(CATALOGUE, got):
        assert (row["browser"], row["os"], row["device"]) == (browser, os_, device), agent


def test_allow_list_is_the_fifteen_names():
    assert len(ALLOWED_BROWSERS) == 15 and "Other" in ALLOWED_BROWSERS and "Electron" not in ALLOWED_BROWSERS
