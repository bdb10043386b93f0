"""Judges page addresses by rules and by a list of blocked hosts.

The list is applied as a cascade of Bloom filters. The first holds the listed hosts, the second the other
hosts that the first lets through by mistake, the third the listed hosts that the second lets through, and
so on until no mistakes are left. As it is built over all hosts of the corpus, the cascade is exact for
them, and judging a page takes a few bit tests and no join.

A filter goes to all tasks, so it may hold HOSTS hosts. A longer list takes more passes over the pages,
each with the hosts of one share of a hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.llm.shared import kept

HOSTS = 500_000
BITS = 10  # for each host: one in a hundred other hosts gets through
TESTS = 7


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both are empty for null and where `://` is missing."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of `rules`, such as `example.org/news/`, that fits; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        within = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(within & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _bits(host: Column, level: int, size: int) -> Column:
    """The bits that stand for a host in the filter of one level."""
    one, two = F.xxhash64(host, F.lit(level)), F.xxhash64(F.lit(level), host)
    return F.array(*(F.pmod(F.shiftright(one, 1) + F.shiftright(two, 4) * k, F.lit(size)) for k in range(TESTS)))


def _filter(hosts: DataFrame, level: int, size: int) -> DataFrame:
    """One row with the filter of `hosts`, as an array of 64-bit words."""
    bits = hosts.select(F.explode(_bits(F.col("host"), level, size)).alias("bit"))
    words = bits.groupBy((F.col("bit") / 64).cast("int").alias("at"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word"))
    every = hosts.sparkSession.range(size // 64).select(F.col("id").cast("int").alias("at"), F.lit(0).cast("long").alias("word"))
    words = words.union(every).groupBy("at").agg(F.bit_or("word").alias("word"))
    return kept(words.agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]).alias("words")))


def _holds(host: Column, level: int, size: int, words: DataFrame) -> Column:
    """Whether the filter lets a host through."""
    held = words.scalar()
    bits = _bits(host, level, size)
    tests = (F.getbit(F.get(held, (bits[k] / 64).cast("int")), (bits[k] % 64).cast("int")) == 1 for k in range(TESTS))
    return reduce(lambda a, b: a & b, tests)


def _cascade(listed: DataFrame, others: DataFrame):
    """Build the filters over two sets of hosts. Returns a function from a host to whether it is listed."""
    levels = []
    while n := listed.count():
        size = -(-n * BITS // 64) * 64
        levels.append((len(levels), size, _filter(listed, len(levels), size)))
        through = kept(others.where(_holds(F.col("host"), *levels[-1])))
        listed, others = through, listed

    def is_listed(host: Column) -> Column:
        answer = F.lit(len(levels) % 2 == 1)
        for level in reversed(levels):
            answer = F.when(_holds(host, *level), answer).otherwise(level[0] % 2 == 1)
        return answer

    return is_listed


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], listed: DataFrame) -> DataFrame:
    """Judge every page (page_id, url): page_id, host, path, rule, verdict (allow or block).

    The longest rule that fits decides, and `allow` wins where a rule is in both lists. Where no rule fits,
    pages of a host in `listed` (host) are blocked. Returns one row for each row of `pages`. Null addresses
    have an empty host and path. Null hosts in the list are ignored; other columns are, too.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    hosts = kept(pages.select("host").distinct())
    listed = kept(listed.select(F.lower("host").alias("host")).where("host is not null").distinct())
    passes = max(1, -(-listed.count() // HOSTS))
    share = F.pmod(F.hash("host"), F.lit(passes))
    out = []
    for k in range(passes):
        own, known = listed.where(share == k), hosts.where(share == k)
        is_listed = _cascade(kept(known.join(own, "host", "left_semi")), kept(known.join(own, "host", "left_anti")))
        verdict = F.when(rule.isin(*allow), "allow").when(rule.isin(*block) | is_listed(F.col("host")), "block")
        out.append(pages.where(share == k).select("*", rule.alias("rule"), verdict.alias("verdict")))
    return reduce(DataFrame.union, out).fillna("allow", ["verdict"])
