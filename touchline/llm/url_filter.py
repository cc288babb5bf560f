"""URL filter: host and path rules first, then a weighted vocabulary found with one Aho-Corasick
pass over the URL."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from touchline.llm.arrow_text import add_columns

# How much each word of a URL speaks for an unwanted page; BLOCK_WEIGHT in all blocks it.  Words with full
# weight hardly occur elsewhere, those with 7 name an unwanted topic but also stand in harmless URLs, those
# with 3 only confirm one that the host holds, and those below zero speak for a harmless page.  A star stands for
# letters that may follow or go before.
BLOCK_WEIGHT = 10
TOPICS = {
    "adult": {
        10: "*porn* *hentai* *camgirl* xxx xxxx milf milfs escorts hot-girls hot-babes hotgirls blowjob bukkake creampie "
            "gangbang upskirt redtube *xvideo* xhamster *sexcam* livesex",
        7: "adult adults sex sexy sexual nude* nudity naked erotic erotica escort* fetish bdsm webcams cams cam stripper strippers "
           "swinger swingers hookup hookups dating tits boobs nsfw playmate lingerie",
        3: "hot girl girls babe babes teen teens amateur mature singles x xx rated uncensored",
    },
    "gambling": {
        10: "*sportsbook* onlinecasino casinobonus freespins",
        7: "*casino* *poker* bet bets *betting bettor gamble gambling gambler *jackpot* *roulette* *blackjack* baccarat slots "
           "bookmaker bookmakers bookie bookies wager wagers wagering lottery lotto bingo",
        3: "win wins winner winners winning slot spin spins odds chips stake stakes deposit payout payouts vegas lucky",
    },
    "pharmacy": {
        10: "*viagra* cialis levitra kamagra sildenafil tadalafil",
        7: "pill pills *pharmacy *pharmacies drugstore meds medication medications prescription prescriptions xanax valium tramadol "
           "oxycodone phentermine ambien steroids",
        3: "generic rx dose dosage diet slimming weightloss enlargement overnight",
    },
    "spam": {
        10: "getrichquick makemoneyfast",
        7: "spam spams spammer spammers spamming scam scams phishing replica replicas payday* loan loans clickbait backlink backlinks "
           "giveaway giveaways sweepstakes forex",
        3: "farm farms link links cash money earn rich profit profits instant fast guaranteed prize prizes millionaire seo bulk mailer",
    },
    "advertising": {
        10: "doubleclick adserver adservers adclick popunder popunders clicktracker",
        7: "ad ads advert adverts advertising advertisement advertisements adware popup popups banner banners affiliate affiliates",
        3: "track tracks tracker trackers tracking click clicks pixel sponsor sponsored impression impressions serve server network",
    },
    "piracy": {
        10: "warez keygen keygens",
        7: "torrent torrents crack cracks cracked serialz nulled pirated",
        3: "download downloads serial serials full",
    },
    "any": {
        3: "free cheap cheapest discount bonus bonuses best buy online sale deal deals offer offers promo",
        -6: "education educational school schools university college learning literacy health hospital clinic library museum research "
            "science statistics policy law prevention therapy recovery support counselling counseling awareness charity government",
    },
}
VOCABULARY = tuple((term, weight) for topic in TOPICS.values() for weight, terms in topic.items() for term in terms.split())

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host (A-Z in lower case) and the path of a URL; both empty when it has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:].split("?", 1)[0].split("#", 1)[0]
    return rest[:end].translate(LOWER), path


@dataclass(frozen=True)
class UrlPolicy:
    """``rules`` map ``host/path-start`` to ``allow`` or ``block``.  A rule fits its host and all
    subdomains when the path starts with the rule's path; the longest fitting rule decides.  Without one,
    a URL is blocked when one of its terms weighs ``needed`` alone, or when its different terms do so together and one
    of them weighs over half of that, so that confirming words alone never block.  Words that only confirm count where the
    host holds such a term too: a page may well speak of loans and offers.  A term counts only between characters that
    are not letters, except where a star marks it as open."""

    rules: tuple[tuple[str, str], ...] = ()
    vocabulary: tuple[tuple[str, int], ...] = VOCABULARY
    needed: int = BLOCK_WEIGHT

    @cached_property
    def by_host(self) -> dict[str, list[tuple[str, str, str]]]:
        found: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in sorted(self.rules, key=lambda r: -len(r[0])):
            host, slash, path = rule.partition("/")
            found.setdefault(host.translate(LOWER), []).append((slash + path, rule, verdict))
        return found

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.vocabulary:
            plain = term.strip("*")
            found.add_word(plain, (plain, weight, term[0] == "*", term[-1] == "*"))
        found.make_automaton()
        return found

    def rule_for(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting rule and its verdict."""
        labels = host.split(".")
        fitting = [(rule, verdict) for i in range(len(labels))
                   for start, rule, verdict in self.by_host.get(".".join(labels[i:]), ()) if path.startswith(start)]
        return max(fitting, key=lambda r: len(r[0]), default=None)

    def terms_in(self, url: str) -> dict[str, int]:
        """The different terms of a URL and their weights."""
        text, hits = url.translate(LOWER), {}
        for end, (term, weight, after, before) in self.automaton.iter(text) if self.vocabulary else ():
            start = end - len(term) + 1
            if (after or not text[start - 1:start].isalpha()) and (before or not text[end + 1:end + 2].isalpha()):
                hits[term] = weight
        return hits

    def judge(self, url: str | None) -> tuple[str, str, str | None, str, int, int, int]:
        host, path = host_and_path(url)
        names_topic = lambda weight: 2 * weight > self.needed
        terms = self.terms_in(url or "")
        confirmed = any(map(names_topic, self.terms_in(host).values()))
        weights = [w for w in terms.values() if confirmed or w < 0 or names_topic(w)]
        rule = self.rule_for(host, path)
        strict = sum(w >= self.needed for w in weights)
        blocked = strict > 0 or sum(weights) >= self.needed and names_topic(max(weights, default=0))
        return (host, path, rule and rule[0], rule[1] if rule else "block" if blocked else "allow",
                strict, len(terms) - strict, sum(weights))


def filter_urls(pages: DataFrame, policy: UrlPolicy, url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (null: none), the ``verdict`` allow or
    block, how many different terms the URL holds that block alone (``strict_terms``) or not (``soft_terms``), and
    the ``weight`` of them all.  A null URL or one without
    ``://`` has an empty host and path and no rule.  Every row is judged by itself, so repeated rows
    stay; columns of ``pages`` with one of these names are replaced."""
    def compute(piece):
        rows = [policy.judge(u) for u in piece.column(url).to_pylist()]
        columns = list(zip(*rows)) if rows else [[]] * 7
        return [pa.array(c, pa.string()) for c in columns[:4]] + [list(c) for c in columns[4:]]

    return add_columns(pages, [*(StructField(c, StringType()) for c in ("host", "path", "rule", "verdict")),
                               StructField("strict_terms", LongType()), StructField("soft_terms", LongType()), StructField("weight", LongType())],
                       compute, url, keep)
