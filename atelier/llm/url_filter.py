"""Address filter: rules for hosts and paths first, a weighted vocabulary for the rest.

One strict term in an address rejects it; soft terms reject it only when several
different ones occur. A term counts only between characters that are neither
letters nor digits. All terms are found in one pass of an Aho-Corasick automaton.

Defined cases: a null address, or one without "://", has an empty host and path
and is judged by the vocabulary (null has no terms and is allowed); repeated rows
are judged each for itself; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.storage import read_table

# Terms that reject an address on their own.
STRICT_TERMS = ("adult", "casino", "gambling", "hentai", "malware", "nude", "phishing", "porn", "sex", "spam",
                "viagra", "warez", "xxx")
# Terms that reject an address when several different ones occur.
SOFT_TERMS = ("ads", "banner", "bet", "bets", "bonus", "cheap", "crack", "dating", "deal", "discount", "download",
              "farm", "free", "jackpot", "loan", "lottery", "pills", "poker", "popup", "prize", "slots", "torrent",
              "track", "tracker", "win")
SOFT_HITS = 2

# Rules as (verdict, host and path prefix).
SITE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, terms in (("soft", soft), ("strict", strict)):
        for term in terms:
            found.add_word(term, (term, kind))
    found.make_automaton()
    return found


def rejected_by_terms(address: str | None, strict: tuple[str, ...] = STRICT_TERMS,
                      soft: tuple[str, ...] = SOFT_TERMS, soft_hits: int = SOFT_HITS) -> bool:
    """True for one strict term or `soft_hits` different soft terms."""
    text = (address or "").lower()
    seen = set()
    for last, (term, kind) in _automaton(strict, soft).iter(text):
        first = last - len(term) + 1
        if (first and text[first - 1].isalnum()) or text[last + 1 : last + 2].isalnum():
            continue
        if kind == "strict":
            return True
        seen.add(term)
        if len(seen) >= soft_hits:
            return True
    return False


def terms_reject(address: Column, strict=STRICT_TERMS, soft=SOFT_TERMS, soft_hits: int = SOFT_HITS) -> Column:
    @F.pandas_udf("boolean")
    def judged(addresses: pd.Series) -> pd.Series:
        return addresses.map(lambda a: rejected_by_terms(a, tuple(strict), tuple(soft), soft_hits)).astype(bool)

    return judged(address)


def address_parts(address: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty where there is no '://'."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    whole = F.coalesce(address, F.lit(""))
    return (F.translate(F.regexp_extract(whole, pattern, 1), UPPER, LOWER), F.regexp_extract(whole, pattern, 2))


def _by_rules(host: Column, path: Column, rules, value) -> Column:
    """The value of the longest fitting rule; null if none fits."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, rest = rule[1].partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.lit(value(rule))).otherwise(chosen)
    return chosen


def judge_addresses(pages: DataFrame, rules=SITE_RULES, strict=STRICT_TERMS, soft=SOFT_TERMS,
                    soft_hits: int = SOFT_HITS) -> DataFrame:
    """Host, path, rule, verdict and the vocabulary's own verdict of every page."""
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"),
                         terms_reject(F.col("url"), strict, soft, soft_hits).alias("terms_reject"))
    by_rule = _by_rules(F.col("host"), F.col("path"), rules, lambda r: r[0])
    return parts.select("page_id", "host", "path",
                        _by_rules(F.col("host"), F.col("path"), rules, lambda r: r[1]).alias("rule"),
                        F.coalesce(by_rule, F.when(F.col("terms_reject"), "block").otherwise("allow")).alias("verdict"),
                        "terms_reject")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    return judge_addresses(read_table(spark, folder, "pages"))
