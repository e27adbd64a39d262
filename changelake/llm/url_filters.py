"""Allow and block rules for URLs, found through their rarest literal token.

A rule is either a host with a path prefix (``example.com/en/``, which fits the
host and its subdomains) or a pattern that starts with ``*`` and may hold more
``*`` wildcards (``*/ads/*``).  Testing every rule on every URL does not scale, so
each rule is filed under one word it must contain, the one that the fewest URLs
have.  The words of a URL fetch their rules, and only those run as expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.tables import ascii_lower, listed

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Blocked wherever no host rule decides: advertising, accounts, shopping carts, gambling, adult pages.
BLOCKED_PATTERNS = ["*/ads/*", "*/adserver/*", "*/login/*", "*/signup/*", "*/cart/*", "*/checkout/*", "*casino*", "*porn*"]


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``(rule, action)`` rows from pairs such as ``("example.com/en/", "block")``."""
    return listed(spark, rules, "rule string, action string")


def _whole_words(pattern: Column) -> Column:
    """Words of a rule that are complete words of every URL it fits ('' if it has none)."""
    words = F.regexp_extract_all(ascii_lower(pattern), F.lit(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"), F.lit(0))
    return F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))


def _expressions(rules: DataFrame) -> DataFrame:
    on_host = ~F.col("rule").startswith("*")
    literal = F.replace(F.replace(F.col("rule"), F.lit("\\"), F.lit(r"\E\\\Q")), F.lit("*"), F.lit(r"\E.*\Q"))
    return rules.where("rule is not null").select(
        "rule", "action", on_host.alias("on_host"),
        F.concat(F.when(on_host, F.lit(r"(?s)^(?:[^/]*\.)?\Q")).otherwise(F.lit(r"(?s)\Q")), literal, F.lit(r"\E")).alias("expression"),
        _whole_words(F.when(on_host, F.concat("rule", F.lit("*"))).otherwise(F.col("rule"))).alias("words"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Judge every row's URL.

    Adds ``host`` (A-Z lower-cased), ``path``, ``rule`` (the host rule that decided,
    else null), ``pattern`` (the pattern that decided, else null) and ``verdict``
    (``allow`` or ``block``), replacing columns of those names.  Host rules outrank
    patterns; among rules of a kind the longest wins, then the last in text order.
    A URL without ``://``, or null, has an empty host and path and is allowed unless
    a pattern fits the empty text.  Rows may repeat; each distinct address is judged
    once.  An empty rule table allows everything.
    """
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    addressed = pages.withColumns({"host": ascii_lower(F.regexp_extract(url, ADDRESS, 1)), "path": F.regexp_extract(url, ADDRESS, 2)})
    addressed = addressed.withColumn("__address", F.concat("host", "path"))
    addresses = addressed.select("__address").distinct()
    words = F.array_distinct(F.regexp_extract_all(ascii_lower(F.col("__address")), F.lit("[a-z0-9]+"), F.lit(0)))
    by_word = addresses.select("__address", F.explode(F.array_append(words, F.lit(""))).alias("word"))

    filed = _expressions(rules)
    wanted = filed.select(F.explode("words").alias("word")).distinct()
    spread = by_word.join(wanted, "word").groupBy("word").agg(F.count("*").alias("urls"))
    rarest = filed.withColumn("word", F.explode("words")).join(spread, "word").groupBy("rule", "action", "on_host", "expression").agg(F.min_by("word", F.struct("urls", "word")).alias("word"))

    fits = by_word.join(rarest, "word").where(F.expr("__address rlike expression"))
    best = fits.groupBy("__address").agg(F.max(F.struct("on_host", F.length("rule").alias("size"), "rule", "action")).alias("__best"))
    judged = addressed.drop("rule", "pattern", "verdict").join(best, "__address", "left")
    on_host = F.col("__best.on_host")
    return judged.withColumns({
        "rule": F.when(on_host, F.col("__best.rule")),
        "pattern": F.when(~on_host, F.col("__best.rule")),
        "verdict": F.coalesce("__best.action", F.lit("allow")),
    }).drop("__address", "__best")
