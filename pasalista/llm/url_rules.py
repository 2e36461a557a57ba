"""URL filtering with one bit-parallel automaton for all rules.

Rules are globs over a canonical URL: a full stop, the host in lower case and the path, as in
``.www.example.org/en/1``. In a glob, ``*`` stands for any run without a slash, ``**`` for any
run, ``?`` for one byte but a slash, and a backslash takes the next character literally.

All globs lie side by side in the bits of a few machine words (Shift-And). One step per byte
moves every bit that may advance, for all rules and all URLs of a batch at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URLS_AT_ONCE = 5_000

#: Words that mark gambling, adult, drug, spam and advertising hosts. They count only whole, between
#: full stops, hyphens and the ends of the host, so that alphabets.example.org is not taken for bets.
BLOCKED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "xxx")
BLOCKED_GLOBS = tuple(
    f"*{start}{word}{end}" for word in BLOCKED_HOST_WORDS for start in ".-" for end in (".**", "-**", ":**", "/**", ""))


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        literal = "".join(f"\\{c}" if c in "*?\\" else c for c in self.name)
        return f"*.{literal}**"


@dataclass(frozen=True)
class Automaton:
    """Bit masks over all globs: bits that a byte lets in, bits that a byte lets stay, the
    first bits, and the (machine word, bit) that tells each glob's match."""

    enter: np.ndarray
    stay: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def matches(self, urls: Sequence[bytes]) -> np.ndarray:
        """Which URL (row) matches which glob (column) from end to end."""
        sizes = np.fromiter(map(len, urls), np.int64, len(urls))
        order = np.argsort(-sizes, kind="stable")
        data, starts = np.frombuffer(b"".join(urls), np.uint8), (np.cumsum(sizes) - sizes)[order]
        state = np.tile(self.first, (len(urls), 1))
        ends = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        for at, running in enumerate(ends.tolist()):
            byte, now = data[starts[:running] + at], state[:running]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved & self.enter[byte]) | (now & self.stay[byte])
        found = np.empty((len(urls), len(self.last)), bool)
        found[order] = (state[:, self.last[:, 0]] >> self.last[:, 1].astype(np.uint64)) & np.uint64(1) == 1
        return found


def compile_globs(globs: Sequence[str]) -> Automaton:
    any_byte = np.ones(256, bool)
    in_name = any_byte.copy()
    in_name[ord("/")] = False
    enter, stay, first, last = [], [], [], []
    for glob in globs:
        first.append(len(enter))
        enter.append(~any_byte)  # nothing moves in from the glob before
        stay.append(~any_byte)
        rest = glob.encode()
        while rest:
            if rest[:1] == b"*":
                stay[-1] = stay[-1] | (any_byte if rest[:2] == b"**" else in_name)
                rest = rest[2 if rest[:2] == b"**" else 1:]
                continue
            step = in_name
            if rest[:1] != b"?":
                rest = rest[1:] if rest[:1] == b"\\" and len(rest) > 1 else rest
                step = np.arange(256) == rest[0]
            enter.append(step)
            stay.append(~any_byte)
            rest = rest[1:]
        last.append(len(enter) - 1)
    words = len(enter) // 64 + 1

    def packed(bits: list[np.ndarray]) -> np.ndarray:
        wide = np.zeros((256, words * 64), np.uint8)
        wide[:, :len(bits)] = np.array(bits).reshape(-1, 256).T
        return np.packbits(wide, axis=1, bitorder="little").view("<u8")

    start = np.zeros((1, words * 64), np.uint8)
    start[0, first] = 1
    return Automaton(packed(enter), packed(stay), np.packbits(start, bitorder="little").view("<u8"),
                     np.array([divmod(bit, 64) for bit in last], np.int64).reshape(-1, 2))


def judge_urls(pages: DataFrame, site_rules: Sequence[SiteRule], blocked_globs: Sequence[str] = BLOCKED_GLOBS,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, glob) of every page, in bounded memory however many URLs.

    ``host`` runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower
    case; ``path`` goes on to ``?`` or ``#``. A null URL or one without ``://`` has neither and
    is allowed. The longest site rule that fits decides, named in ``rule``; without one, a URL
    is blocked if any glob matches it, the first being named in ``glob``. Rows stay as they are.
    """
    site_rules = sorted(site_rules, key=lambda rule: -len(rule.name))
    automaton = compile_globs([rule.glob for rule in site_rules] + list(blocked_globs))
    rules, globs = np.array([*(r.name for r in site_rules), None]), np.array([*blocked_globs, None])
    verdicts = np.array([*(r.verdict for r in site_rules), None])

    @F.pandas_udf("rule string, verdict string, glob string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        raw = [url.encode() for url in urls]
        found = [automaton.matches(raw[i:i + URLS_AT_ONCE]) for i in range(0, len(raw), URLS_AT_ONCE)]
        found = np.concatenate([*found, np.empty((0, len(automaton.last)), bool)])
        by_site, by_glob = found[:, :len(site_rules)], found[:, len(site_rules):]
        site = np.where(by_site.any(1), np.pad(by_site, ((0, 0), (0, 1))).argmax(1), len(site_rules))
        glob = np.where(by_glob.any(1), np.pad(by_glob, ((0, 0), (0, 1))).argmax(1), len(globs) - 1)
        other = np.where(glob < len(globs) - 1, "block", "allow")
        return pd.DataFrame({
            "rule": rules[site], "verdict": np.where(site < len(site_rules), verdicts[site], other), "glob": globs[glob]})

    url = F.coalesce(pages[url_col], F.lit(""))
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    parts = pages.select(
        pages[id_col].alias("key"), F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"))
    judged = parts.withColumn("judged", judge(F.concat(F.lit("."), "host", "path")))
    return judged.select(F.col("key").alias(id_col), "host", "path", "judged.rule", "judged.verdict", "judged.glob")
