"""Allowing and blocking URLs by written rules and by rules mined from the URLs they decide.

A written rule such as ``example.org/en/`` fits its host and all subdomains when the URL's path
starts with the rule's; the longest wins.  The URLs decided that way are labels: FP-growth mines
which combinations of URL tokens go with which verdict, and combinations with enough support and
confidence become rules.  A mined rule is filed under one of its tokens (an inverted index); it fits
a URL that holds all its tokens, and the most confident one gives the verdict.  Without any, the
most common verdict among the labels holds (``allow`` if there are none).  Tokens that occur in exactly
the same labelled URLs, as those of a page template do, would give every subset of theirs as a
combination; one of them stands for all while rules are mined and matched, which leaves the verdicts as they are.

Repeated rows are judged, and count as labels, once each.  An empty table gives an empty result.

A null URL or one without ``://`` has an empty host and path and is judged like any other.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.operators.ordering import small

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LABEL = "verdict "  # no URL token holds a space


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def written_rule(rules: dict[str, str]) -> Column:
    """The longest rule (host and path in one text) that fits the columns host and path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _tokens(url: Column) -> Column:
    """Distinct tokens of a URL: each end of the host, and the words of the rest with digits as one sign."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rest = F.substring(url, F.instr(url, "://") + 3 + F.length("host"), F.length(url))
    words = F.split(F.regexp_replace(F.coalesce(rest, F.lit("")), "[0-9]+", "0"), r"[^\p{L}\p{N}_]+")
    named = F.concat(F.transform(ends, lambda t: F.concat(F.lit("host:"), t)), F.transform(words, lambda t: F.concat(F.lit("word:"), t)))
    return F.array_distinct(F.filter(named, lambda t: ~t.isin("host:", "word:")))


def always_together(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> dict[str, str]:
    """For frequent tokens that occur in exactly the same rows: each token and the first of its group, which can stand for it.

    Rows are compared by sums of two 64-bit hashes over the rows that hold a token.  Only tokens with enough support are looked at,
    so there are at most as many as a URL has tokens on average, divided by the support.
    """
    held = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").alias("a"), F.xxhash64(F.lit(1), "tokens").alias("b"))
    total = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).alias(c)
    tokens = held.groupBy("token").agg(F.count("*").alias("rows"), total("a"), total("b")).where(F.col("rows") >= min_support * labelled.count())
    groups = tokens.groupBy("rows", "a", "b").agg(F.array_sort(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1)
    return {token: group.tokens[0] for group in groups.toLocalIterator() for token in group.tokens}


def _stand_ins(tokens: Column, first_of: dict[str, str]) -> Column:
    """``tokens`` with one token in place of all that always occur together."""
    if not first_of:
        return tokens
    known = F.map_from_arrays(F.array(*map(F.lit, first_of)), F.array(*map(F.lit, first_of.values())))
    return F.array_distinct(F.transform(tokens, lambda t: F.coalesce(known[t], t)))


def mined_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that imply a verdict: tokens, verdict, confidence, support.

    ``labelled`` has columns tokens and verdict.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(_LABEL), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(_LABEL)))
    return rules.select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(_LABEL) + 1, 99).alias("verdict"), "confidence", "support")


def judged(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row: the id, host, path, the written rule that fits (or null) and the verdict.

    ``rules`` maps each written rule to ``allow`` or ``block``.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", written_rule(rules)).withColumn("tokens", _tokens(F.col("url")))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    labelled = rows.where("rule is not null").select("tokens", verdicts[F.col("rule")].alias("verdict"))
    common = labelled.groupBy("verdict").count().orderBy(F.desc("count"), "verdict").first()
    if common is None:
        return rows.select(F.col("id").alias(id_col), "host", "path", "rule", F.lit("allow").alias("verdict"))
    first_of = always_together(labelled)
    rows, labelled = (df.withColumn("tokens", _stand_ins(F.col("tokens"), first_of)) for df in (rows, labelled))
    found = mined_rules(labelled).cache()
    # frequent tokens number at most the tokens of a URL divided by the support
    known = sorted({t for r in found.select("tokens").toLocalIterator() for t in r.tokens})
    rows = rows.withColumn("known", F.array_sort(F.array_intersect("tokens", F.array(*map(F.lit, known)).cast("array<string>"))))
    index = small(found.withColumn("filed", F.col("tokens")[0]))
    seen = rows.where("rule is null").select("known").distinct()
    fits = seen.withColumn("filed", F.explode("known")).join(index, "filed").where(F.size(F.array_except("tokens", "known")) == 0)
    best = fits.groupBy("known").agg(F.max(F.struct("confidence", "support", "verdict"))["verdict"].alias("mined"))
    return rows.join(small(best), "known", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], "mined", F.lit(common["verdict"])).alias("verdict"))
