"""Judges URLs by host and path rules, then by a weighted vocabulary.

The vocabulary is searched with an Aho-Corasick automaton, which finds all terms in one pass
over the URL. A term counts only between boundaries, so `bet` isn't found in `alphabet`. One
strict term rejects a URL, and so do several distinct soft ones. Inflected forms are one term.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitscope.llm.words import free_name, others

ALLOW, BLOCK = "allow", "block"

#: Terms of adult, gambling, spam, advertising and tracking sites, each with its inflected and
#: joined forms. One of them is enough.
STRICT = (
    # adult
    "porn porno pornos porns pornography pornographic pornstar pornstars pornhub freeporn", "xxx xxxx", "hentai", "milf milfs", "nsfw", "camgirl camgirls", "sexcam sexcams livesex",
    "sexchat sexchats", "sextoy sextoys", "sexshop sexshops", "sexvideo sexvideos sextape sextapes", "sexdating", "blowjob blowjobs", "handjob handjobs", "cumshot cumshots", "creampie creampies",
    "gangbang gangbangs", "threesome threesomes", "upskirt upskirts", "escorts escortservice callgirl callgirls", "striptease stripteases", "bdsm", "x-rated",
    # gambling
    "casino casinos kasino kasinos onlinecasino onlinecasinos", "jackpot jackpots", "sportsbook sportsbooks", "bookmaker bookmakers bookie bookies", "roulette", "blackjack", "baccarat",
    "freespin freespins free-spins", "freebet freebets", "sportsbet sportsbetting sports-betting", "slot-machine slot-machines slotmachine slotmachines", "togel", "videopoker onlinepoker",
    # spam
    "viagra", "cialis", "levitra", "kamagra", "payday-loan payday-loans paydayloan paydayloans", "linkfarm linkfarms link-farm link-farms", "spamfarm spamfarms",
    "buybacklinks buy-backlinks", "get-rich-quick getrichquick", "penis-enlargement",
    # advertising and tracking
    "adserver adservers ad-server ad-servers adserve adserving", "adservice adservices", "adsystem adsystems", "adnetwork adnetworks ad-network ad-networks", "adclick adclicks", "doubleclick",
    "adtrack adtracker adtrackers adtracking", "clicktrack clicktracker clicktrackers clicktracking", "popunder popunders", "tracking-pixel tracking-pixels trackingpixel trackingpixels",
)
#: Terms that reject a URL if its host has them, and are soft in the rest of it.
HOST = ("adult", "sex sexy", "nude nudes", "erotic erotica", "gambling gamble gambler gamblers")
#: Terms that also stand in harmless URLs.
SOFT = (
    # adult
    "adults", "babe babes", "dating", "escort", "fetish fetishes", "hookup hookups", "lingerie", "naked", "sexual", "stripper strippers", "swinger swingers", "webcam webcams",
    # gambling
    "bet bets betting bettor bettors", "bingo", "bonus bonuses", "lottery lotteries lotto", "poker", "prize prizes", "slot slots", "wager wagers wagering", "win wins winning", "winner winners",
    # spam
    "backlink backlinks", "cheap cheaper cheapest", "farm farms", "free", "giveaway giveaways",
    "loan loans", "phentermine", "sildenafil", "tadalafil", "pharmacy pharmacies", "pill pills", "replica replicas", "spam spams spammer spammers spamming", "steroid steroids",
    # advertising and tracking
    "ad ads", "advert adverts advertise advertiser advertisers advertising advertisement advertisements", "affiliate affiliates", "banner banners", "beacon beacons", "click clicks",
    "pixel pixels", "popup popups", "promo promos promotion promotions", "retargeting", "sponsor sponsors sponsored", "track tracks tracker trackers tracking", "telemetry",
)
#: Phrases whose words don't count as terms.
HARMLESS = (
    "adult-care", "adult-education", "adult-health", "adult-learner", "adult-learners", "adult-learning", "adult-literacy", "adult-social-care", "young-adult", "young-adults",
    "gambling-addiction", "gambling-commission", "gambling-help", "problem-gambling", "safer-sex", "safe-sex", "same-sex", "sex-ed", "sex-education", "ad-hoc", "free-software", "free-speech", "nobel-prize",
)
IS_SOFT, IS_HOST, IS_STRICT, IS_HARMLESS = range(4)
#: Everything up to the end of the host.
HOST_END = re.compile(r"(?s).*?://[^/?#]*")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """From the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the host's end up to `?`, `#` or the end; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The fitting rule with the longest host and path, as (rule, verdict); NULL if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.host)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def count_terms(url: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """How many distinct strict and soft terms stand between non-alphanumeric characters.

    A hyphen in a term stands for any such character.
    """
    url = url.lower()
    host = HOST_END.match(url)
    host_end = host.end() if host else 0
    text = f"-{re.sub(r'[\W_]', '-', url)}-"
    hits = [(end - size, end, kind, term) for end, (size, kind, term) in automaton.iter(text) if text[end + 1] == "-" and text[end - size] == "-"]
    harmless = [(start, end) for start, end, kind, _ in hits if kind == IS_HARMLESS]
    strict, soft = set(), set()
    for start, end, kind, term in hits:
        if kind != IS_HARMLESS and not any(a <= start and end <= b for a, b in harmless):
            (strict if kind == IS_STRICT or (kind == IS_HOST and end <= host_end) else soft).add(term)
    return len(strict), len(soft - strict)


def build_automaton(strict: tuple[str, ...], soft: tuple[str, ...], host: tuple[str, ...] = (), harmless: tuple[str, ...] = ()) -> ahocorasick.Automaton:
    """Terms are given as their forms, with spaces between them."""
    automaton = ahocorasick.Automaton()
    for kind, terms in ((IS_SOFT, soft), (IS_HOST, host), (IS_STRICT, strict), (IS_HARMLESS, harmless)):
        for term in terms:
            for form in term.split():
                automaton.add_word(form, (len(form), kind, term))
    automaton.make_automaton()
    return automaton


def judge_urls(pages: DataFrame, url: str = "url", rules: list[Rule] | None = None, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, soft_limit: int = 2, host_terms: tuple[str, ...] = HOST, harmless: tuple[str, ...] = HARMLESS) -> DataFrame:
    """Adds host, path, rule, verdict, strict_hits and soft_hits to each row.

    The longest fitting rule decides; without one, the vocabulary blocks a URL with a strict
    term or with `soft_limit` distinct soft ones. NULL and empty URLs have no terms and are
    allowed. Columns of the same names are replaced, repeated rows are each judged.
    """

    @F.pandas_udf("struct<strict:int,soft:int>")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(strict, soft, host_terms, harmless)
        for urls in batches:
            yield pd.DataFrame([count_terms(u or "", automaton) for u in urls], columns=["strict", "soft"], dtype="int32")

    own = ("host", "path", "rule", "verdict", "strict_hits", "soft_hits")
    kept, parts = others(pages.columns, own, [url]), free_name("url_parts", pages.columns)
    address, host, path = F.col(url), host_of(F.col(url)), path_of(F.col(url))
    judged = pages.select(*kept, F.struct(host.alias("host"), path.alias("path"), longest_rule(host, path, rules or []).alias("by"), hits(address).alias("n")).alias(parts))
    part = F.col(parts)
    rejected = (part["n"]["strict"] >= 1) | (part["n"]["soft"] >= soft_limit)
    return judged.select(
        *kept,
        part["host"].alias("host"),
        part["path"].alias("path"),
        part["by"]["rule"].alias("rule"),
        F.coalesce(part["by"]["verdict"], F.when(rejected, BLOCK).otherwise(ALLOW)).alias("verdict"),
        part["n"]["strict"].alias("strict_hits"),
        part["n"]["soft"].alias("soft_hits"),
    )
