"""URL verdicts from fixed rules and from token combinations mined with FP-growth.

A URL is a set of tokens: the parts of its host, its folders, file type and query keys.
FP-growth finds token combinations that are frequent among labelled URLs. Those that
mostly stand for unwanted pages become rules. An index from token to rule finds the
rules that a URL fulfils without trying every pair.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitframe.llm.tables import stored

BLOCK, ALLOW = "block", "allow"
UNWANTED = "label=unwanted"


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(text, "(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(url: str = "url") -> Column:
    """The distinct tokens of a URL; digits are masked, as page numbers say nothing about a site."""
    host, path = url_parts(url)
    query = F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), "\\?([^#]*)", 1)
    named = lambda kind, parts: F.transform(F.filter(parts, lambda p: p != ""),
                                            lambda p: F.concat(F.lit(kind), F.regexp_replace(p, "[0-9]+", "0")))
    return F.array_distinct(F.concat(
        named("host=", F.split(host, "[.]")), named("folder=", F.split(path, "/")),
        named("type=", F.array(F.regexp_extract(path, "[.]([A-Za-z]{1,5})$", 1))),
        named("key=", F.transform(F.split(query, "&"), lambda p: F.regexp_extract(p, "^([^=]*)", 1)))))


def mine_block_rules(urls: DataFrame, min_confidence: float = 0.8, min_cases: int = 20) -> DataFrame:
    """Rules from labelled URLs (columns url, unwanted): rule_tokens, alike, confidence and support.

    A combination needs ``min_cases`` unwanted pages, however many URLs are labelled, and
    must mean an unwanted page in ``min_confidence`` of its cases. Rules that hold a
    shorter rule are left out. No labels give no rules.

    Tokens that always occur together count as one: ``rule_tokens`` has the first of them, and ``alike`` lists them all for
    each, any of which will do. FP-growth combines only tokens that have enough cases and are no rule by themselves.
    """
    label = F.when(F.col("unwanted"), 1).otherwise(0).alias("bad")
    seen = stored(urls.where("unwanted is not null").select(
        F.monotonically_increasing_id().alias("row"), url_tokens().alias("tokens"), label), "labelled-urls")
    total = max(seen.count(), 1)
    where = F.xxhash64("row")
    tokens = (seen.select("row", "bad", F.explode("tokens").alias("token")).groupBy("token")
              .agg(F.count("*").alias("pages"), F.sum("bad").alias("cases"), F.bit_xor(where).alias("rows"),
                   F.sum(where.cast("decimal(38,0)")).alias("sum")).where(F.col("cases") >= min_cases))
    groups = stored(tokens.groupBy("pages", "cases", "rows", "sum").agg(F.array_sort(F.collect_list("token")).alias("alike"))
                    .select(F.col("alike")[0].alias("token"), "alike", "pages", "cases"), "token-groups")
    is_rule = F.col("cases") >= min_confidence * F.col("pages")
    single = groups.where(is_rule).select(F.array("token").alias("rule_tokens"), (F.col("cases") / F.col("pages")).alias("confidence"),
                                          (F.col("cases") / total).alias("support"))
    members = (seen.select("row", "bad", F.explode("tokens").alias("token")).join(groups.where(~is_rule).select("token"), "token")
               .groupBy("row", "bad").agg(F.collect_list("token").alias("items")))
    items = members.select(F.when(F.col("bad") == 1, F.concat("items", F.array(F.lit(UNWANTED)))).otherwise(F.col("items")).alias("items"))
    least = min(1.0, (min_cases - 0.5) / max(items.count(), 1))  # FP-growth rounds the number of cases up
    mined = FPGrowth(itemsCol="items", minSupport=least, minConfidence=min_confidence).fit(items).associationRules
    rules = single.unionByName(mined.where(F.array_contains("consequent", UNWANTED)).select(
        F.array_sort("antecedent").alias("rule_tokens"), "confidence", "support")).withColumn("rule_id", F.xxhash64("rule_tokens"))
    parts = stored(rules.select("*", F.explode("rule_tokens").alias("token")).join(groups.select("token", "alike", "pages"), "token"),
                   "rule-tokens")
    shorter = parts.select("token", F.col("rule_id").alias("short_id"), F.size("rule_tokens").alias("short_size"))
    covered = (parts.select("token", "rule_id", F.size("rule_tokens").alias("size")).join(shorter, "token")
               .where("short_size < size").groupBy("rule_id", "short_id", "short_size")
               .count().where("count = short_size").select("rule_id").distinct())
    return (parts.join(covered, "rule_id", "left_anti").groupBy("rule_id", "rule_tokens", "confidence", "support")
            .agg(F.array_sort(F.collect_list(F.struct("pages", "alike"))).alias("_parts"))
            .select("rule_id", "rule_tokens", F.col("_parts.alike").alias("alike"), "confidence", "support"))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``urls`` of which some mined rule holds all tokens.

    Rules are found by their rarest token, which is the first in ``alike``; the others are then looked up in the URL.
    """
    index = rules.select(F.explode(F.col("alike")[0]).alias("token"), "alike")
    tokens = urls.select("url").distinct().withColumn("tokens", url_tokens())
    return (tokens.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.forall("alike", lambda same: F.arrays_overlap(same, F.col("tokens")))).select("url").distinct())


def fixed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and start of the path, like ``example.net/en/``) that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, mined: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per row of ``pages``: id, host, path, rule and verdict (``allow`` or ``block``).

    ``rules`` maps fixed rules to verdicts; the longest that fits decides. For all other
    URLs a match with a mined rule blocks. Null URLs and URLs without ``://`` have empty
    parts and are allowed. Repeated rows get equal verdicts.
    """
    host, path = url_parts("url")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    blocked = matching_rules(rows, mined).select(F.col("url").alias("blocked_url"))
    verdict = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(says)) for rule, says in rules.items()),
                         F.when(F.col("blocked_url").isNotNull(), F.lit(BLOCK)), F.lit(ALLOW))
    return (rows.join(blocked, rows["url"] == blocked["blocked_url"], "left")
            .select("id", host.alias("host"), path.alias("path"), fixed_rule(host, path, rules).alias("rule"), "blocked_url")
            .select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict")))
