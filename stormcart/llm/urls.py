"""URL filtering with host and path rules, a blocked Bloom filter and an exact join.

Only DataFrame functions are used. The filter is a table of 512-bit blocks: a listed URL
sets one bit in each of the eight words of one block. URLs whose eight bits are all set may
be listed; a join with the list itself decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.llm.rows import read_table
from stormcart.session import materialize

WORDS = 8

#: Listed URLs for each block; about one in a thousand others then passes the filter.
URLS_PER_BLOCK = 32

#: Blocks that are broadcast at most, of 72 bytes each. With a list too long for them, more
#: URLs pass to the join, which decides in any case.
MOST_BLOCKS = 1 << 20


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

#: Query parameters that tell how a visitor came, not which page it is.
TRACKING = r"(utm_[a-z]+|ref|gclid|fbclid)=[^&#]*"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """The host, with ASCII letters lower-cased; empty for null or without ``://``."""
    return _lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """The path between host and query or fragment; empty like the host."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for a page: no scheme, ``www.``, fragment, tracking or closing slash."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)?$", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(^|&){TRACKING}", ""), r"^&+|&+$", "")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _masks(url: Column) -> list[Column]:
    """The bit that a URL has in each word of its block."""
    bits = F.xxhash64(url, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(bits, 6 * k).bitwiseAND(63).cast("int")) for k in range(WORDS)]


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of a column ``canonical``: block (below ``blocks``) and its words w0 to w7."""
    url = F.col("canonical")
    return listed.groupBy(_block(url, blocks).alias("block")).agg(*(F.bit_or(m).alias(f"w{k}") for k, m in enumerate(_masks(url))))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Allow or block every page by its URL.

    The longest rule that fits decides; among rules of one length, the first given. Without
    one, a page is blocked if ``listed`` (column url) holds its URL in any spelling with the
    same canonical form, and allowed otherwise. A null URL, or one without ``://``, has no
    host and path, fits no rule and is allowed; so are nulls and such URLs in the list
    ignored. Repeated rows are judged alike.

    Returns one row per page: page_id, host, path, rule (its host and path, or null) and
    verdict. Other columns are ignored.
    """
    host, path = F.col("host"), F.col("path")
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    ranked = sorted(rules, key=lambda r: -len(r.name))
    chosen = lambda value: F.coalesce(*(F.when(fits(r), F.lit(value(r))) for r in ranked), F.lit(None).cast("string"))
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), canonical_url(F.col("url")).alias("canonical"))
    judged = judged.withColumns({"rule": chosen(lambda r: r.name), "verdict": chosen(lambda r: r.verdict)})
    listed = listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical != ''").distinct()
    listed = materialize(listed, "listed-urls")
    size = min(MOST_BLOCKS, listed.count() // URLS_PER_BLOCK + 1)
    blocks = F.broadcast(bloom_blocks(listed, size))
    possible = reduce(Column.__and__, (F.col(f"w{k}").bitwiseAND(m) != 0 for k, m in enumerate(_masks(F.col("canonical")))))
    columns = ["page_id", "host", "path", "rule"]
    checked = judged.join(blocks, _block(F.col("canonical"), size) == F.col("block"), "left").withColumn(
        "possible", F.col("rule").isNull() & F.coalesce(possible, F.lit(False))
    )
    exact = listed.select("canonical", F.lit("block").alias("found"))
    hits = checked.where("possible").join(exact, "canonical", "left").select(*columns, F.coalesce("found", F.lit("allow")).alias("verdict"))
    return checked.where("not possible").select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict")).unionByName(hits)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all crawled pages; the list holds the URLs of pages on hosts named as spam."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, pages.where(url_host(F.col("url")).contains("spam")))
