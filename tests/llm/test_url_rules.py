"""The URL automaton against regular expressions, and site rules against a plain version."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pasalista.llm import url_rules
from pasalista.llm.jobs import SITE_RULES


def as_regex(glob):
    out, rest = b"", glob.encode()
    while rest:
        token = re.match(rb"\*\*|\\.|.", rest, re.S)[0]
        out += {b"**": b"(?s:.)*", b"*": b"[^/]*", b"?": b"[^/]"}.get(token) or re.escape(token[-1:])
        rest = rest[len(token):]
    return out


text = st.text("ab/.é", max_size=12)
globs = st.lists(st.text("ab/.*?", max_size=40), min_size=1, max_size=8)


@settings(max_examples=300, deadline=None)
@given(globs, st.lists(text, max_size=6))
def test_automaton_equals_regular_expressions(globs, urls):
    raw = [url.encode() for url in urls]
    found = url_rules.compile_globs(globs).matches(raw)
    assert found.tolist() == [[re.fullmatch(as_regex(glob), url) is not None for glob in globs] for url in raw]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = re.split("[?#]", url.split("://", 1)[1], maxsplit=1)[0]
        host, _, tail = rest.partition("/")
        path = "/" + tail if "/" in rest else ""
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


ODD_URLS = [
    None, "", "example.net/en/", "http://", "://", "HTTP://WWW.Example.NET/en/1?x#y", "http://example.net", "http://net/",
    "http://notnet/", "http://a.org/fr", "http://a.org/fr/", "http://a.org/fr/?q=http://b.net/", "http://example.com/de/x/../",
    "x://example.com?/de/", "http://example.com#/de/", "http://example.net/EN/", "http://ÄÖ.net/\n", "http://casino.org/fr/1",
    "http://casino.org/en/1", "http://a.com/casino", "http://x.net:80/en/", "http://" + "a/" * 9000, "http://b.example.com//de/",
]
CLEAN_URLS = [f"http://{host}/en/1" for host in (
    "alphabets.example.org", "downloads-eu.example.org", "threads-x.example.org", "spills.example.org", "spamalot.org")]
BLOCKED_URLS = [f"http://{host}" for host in (
    "bets.example.org/", "best-bets.example.org/a", "ads-3.example.org/", "www.pills-now.org/", "a.xxx", "a.xxx/b", "a.xxx:80/")]


def test_site_rules(spark, odd_dir):
    odd = [r.url for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("url").collect()]
    urls = ODD_URLS + odd
    pages = spark.createDataFrame([(i, url, "allow") for i, url in enumerate(urls)], "page_id long, url string, verdict string")
    for row in url_rules.judge_urls(pages, SITE_RULES).collect():
        host, path, rule, verdict = plain_verdict(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), urls[row.page_id]
        by_word = "block" if set(re.split("[.:-]", host)) & set(url_rules.BLOCKED_HOST_WORDS) else "allow"
        assert row.verdict == (verdict or by_word), urls[row.page_id]


def test_blocked_words_count_only_whole(spark):
    pages = spark.createDataFrame([(url,) for url in CLEAN_URLS + BLOCKED_URLS], "url string")
    found = {r.url: r.verdict for r in url_rules.judge_urls(pages, [], id_col="url").collect()}
    assert found == dict.fromkeys(CLEAN_URLS, "allow") | dict.fromkeys(BLOCKED_URLS, "block")


def test_empty_table(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), SITE_RULES).collect() == []
