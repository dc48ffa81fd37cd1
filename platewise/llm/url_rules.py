"""URL verdicts from listed rules and, where none fits, from mined ones.

Listed rules name a host (with all its subdomains) and the start of a path.
URLs that they decide are the labels: FP-growth finds which combinations of
URL tokens go with which verdict, rules of too little confidence or support
are pruned, and the rest judge the other URLs through an inverted index from
token to rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.exact_dedup import lower_ascii
from platewise.llm.store import store

# Verdict, host, path.
Rule = tuple[str, str, str]
DEFAULT = "allow"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of ``url``; both empty if null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return lower_ascii(host), path


def listed_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest of ``rules`` that fits, as struct (rule, verdict), or null."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, site, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        fitting = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))
                         ).otherwise(fitting)
    return fitting


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct typed tokens of a URL: host labels, top domain, path segments; numbers become one token."""
    labels, segments = F.split(host, r"\."), F.split(path, "/")
    plain = lambda x: F.regexp_replace(x, "[0-9]+", "0")
    named = lambda x: x != ""
    return F.array_distinct(F.concat(
        F.transform(F.filter(labels, named), lambda x: F.concat(F.lit("host="), plain(x))),
        F.transform(F.filter(F.slice(labels, -1, 1), named), lambda x: F.concat(F.lit("top="), x)),
        F.transform(F.filter(segments, named), lambda x: F.concat(F.lit("path="), plain(x)))))


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """Rules from tokens to a verdict, from rows of ``tokens`` and ``verdict``.

    Returns antecedent (tokens), verdict, confidence, support.  A rule stays if
    no part of its antecedent says the same as surely.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    says = F.col("consequent")[0]
    rules = store(model.associationRules.where(says.startswith("verdict=")).select(
        "antecedent", F.substring_index(says, "=", -1).alias("verdict"), "confidence", "support"), "url-rules")
    shorter = rules.select(F.col("antecedent").alias("part"), F.col("verdict").alias("said"),
                           F.col("confidence").alias("surely"), F.explode("antecedent").alias("key"))
    same = ((F.col("said") == F.col("verdict")) & (F.col("surely") >= F.col("confidence"))
            & (F.size("part") < F.size("antecedent")) & (F.size(F.array_except("part", "antecedent")) == 0))
    keyed = rules.withColumn("key", F.explode("antecedent"))
    redundant = keyed.join(shorter, "key").where(same).select("antecedent", "verdict").distinct()
    return rules.join(redundant, ["antecedent", "verdict"], "left_anti")


def match_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the surest rule fitting each distinct ``tokens`` array, where one does."""
    # Inverted index: a rule is entered under one of its tokens and then checked whole.
    index = rules.withColumn("token", F.element_at("antecedent", 1))
    surest = F.struct("confidence", "support", "verdict")
    return (tokens.distinct().withColumn("token", F.explode("tokens")).join(index, "token")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0)
            .groupBy("tokens").agg(F.max(surest)["verdict"].alias("mined")))


def judge_urls(urls: DataFrame, rules: Sequence[Rule], url: str = "url", support: float = 0.002,
               confidence: float = 0.9) -> DataFrame:
    """``urls`` with host, path, rule and verdict added.

    ``rule`` is the longest listed rule that fits, or null; ``verdict`` is that
    rule's, else the surest mined rule's, else ``allow``.  A null URL, or one
    without ``://``, has an empty host and path and no tokens.  Columns of
    these names in ``urls`` are replaced.
    """
    host, path = url_parts(F.col(url))
    # The row's own columns are kept aside, so that no name of theirs gets in the way.
    parsed = (urls.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
              .withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
              .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    decided = parsed.where("listed is not null").select("tokens", F.col("listed.verdict").alias("verdict"))
    open_ones = parsed.where("listed is null").select("tokens")
    mined = store(match_rules(open_ones, mine_rules(decided, support, confidence)), "url-verdicts")
    own = [F.col("row")[c].alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return parsed.join(mined, "tokens", "left").select(
        *own, "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined", F.lit(DEFAULT)).alias("verdict"))
