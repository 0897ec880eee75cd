"""Filter of URLs by rules for hosts and paths, and by language models where no rule fits.

URLs that the rules allow and those that they block each train a character model of
variable order: the chance of the next character given up to ``ORDER`` characters before it,
where each longer context corrects the estimate of the next shorter one as far as it has
been seen. A URL is judged by how much more likely one model finds it than the other, for
each character. The limit between both verdicts is set on labelled URLs that the models
have not seen.

Contexts are counted exactly by Spark, however many there are. Every run of ``ORDER + 1``
characters gets its log-ratio once, and URLs add up those of their runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.llm.cluster import sent_if_small, stored

ORDER = 5
#: Weight of the shorter context's estimate, in observations.
PRIOR = 2.0
#: One in so many labelled URLs sets the limit and trains nothing.
HELD_OUT = 5
_STEP, _MOST = 0.01, 1000  # the limit is one of 2001 steps around 0
_BEFORE = "\n" * ORDER  # stands before the first character


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the beginning of a path, such as ``example.org/en/``."""

    site: str
    verdict: str  # allow or block

    def fits(self) -> Column:
        host, slash, path = self.site.partition("/")
        found = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return found & F.col("path").startswith(slash + path)


def with_site(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` and ``path`` of ``url``; both empty for null or without ``://``."""
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (urls.withColumn("host", F.translate(host, upper, upper.lower()))
            .withColumn("path", F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)))


def with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) with the longest ``rule`` that fits and its ``verdict``."""
    site, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        site = F.when(rule.fits(), F.lit(rule.site)).otherwise(site)
        verdict = F.when(rule.fits(), F.lit(rule.verdict)).otherwise(verdict)
    return urls.withColumn("rule", site).withColumn("verdict", verdict)


def _with_runs(urls: DataFrame) -> DataFrame:
    """``url_key`` and ``run`` of each character of ``url``: the character after ``ORDER`` others."""
    chars = F.split(F.concat(F.lit(_BEFORE), "url"), "", -1)
    runs = F.transform(F.sequence(F.lit(1), F.length("url")), lambda i: F.concat_ws("", F.slice(chars, i, ORDER + 1)))
    return urls.where(F.length("url") > 0).select("*", F.explode(runs).alias("run"))


def count_runs(urls: DataFrame) -> DataFrame:
    """How often each ``run`` occurs in allowed and blocked URLs; those without ``allowed`` count for neither."""
    return _with_runs(urls).groupBy("run").agg(
        F.count_if("allowed").alias("n1"), F.count_if(~F.col("allowed")).alias("n0"))


def run_ratios(counts: DataFrame) -> DataFrame:
    """``run, ratio``: log P(last character | label 1, those before) - log P(... | label 0).

    Counts of shorter runs are sums over those that end alike. The estimate of each order
    leans on that of the next shorter one as ``PRIOR`` observations.
    """
    levels = [counts]
    for _ in range(ORDER):
        levels.append(stored(levels[-1].groupBy(F.substring("run", 2, ORDER).alias("run"))
                             .agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0")), "runs"))
    chances = None
    for length, level in enumerate(reversed(levels), start=1):
        # As many rows as characters follow a context, at most.
        context = Window.partitionBy(F.substring("run", 1, length - 1))
        level = level.select("*", *[F.sum(f"n{k}").over(context).alias(f"all{k}") for k in (0, 1)])
        if chances is None:
            level = level.select("*", F.lit(1 / 256).alias("less0"), F.lit(1 / 256).alias("less1"))
        else:
            shorter = chances.select(F.col("run").alias("ending"), F.col("p0").alias("less0"), F.col("p1").alias("less1"))
            level = level.withColumn("ending", F.substring("run", 2, ORDER)).join(shorter, "ending")
        chances = level.select("run", *[((F.col(f"n{k}") + PRIOR * F.col(f"less{k}")) / (F.col(f"all{k}") + PRIOR)).alias(f"p{k}")
                                        for k in (0, 1)])
    return chances.select("run", (F.log("p1") - F.log("p0")).alias("ratio"))


def score_urls(urls: DataFrame) -> DataFrame:
    """``url, score`` of each different URL: the mean ratio of its characters.

    ``allowed`` tells what the models learn from; it is null for all other URLs.
    """
    keyed = urls.withColumn("url_key", F.unhex(F.md5("url")))
    ratios = stored(run_ratios(stored(count_runs(keyed), "runs")), "ratios")
    once = keyed.select("url_key", "url").distinct()
    means = (_with_runs(once).select("url_key", "run").join(sent_if_small(ratios), "run")
             .groupBy("url_key").agg(F.avg("ratio").alias("score")))
    return once.join(means, "url_key").select("url", "score")


def judge_urls(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """``urls`` with ``host, path, rule, verdict, score``.

    The longest rule that fits decides; where none does, ``rule`` is null and the models
    decide, which learn from all rows that a rule decides. ``score`` is positive for what looks
    like an allowed URL. A null or empty url scores 0. If the rules don't decide rows of both
    kinds, the models know nothing and allow. Repeated rows count each time. An empty table
    gives no rows. Columns with the results' names are replaced.
    """
    sites = with_rule(with_site(urls), rules)
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    allowed = F.when(F.col("rule").isNotNull() & ~held_out, F.col("verdict") == "allow")
    scores = stored(score_urls(sites.where("url is not null").select("url", allowed.alias("allowed"))), "scores")
    judged = sites.drop("score").join(scores, "url", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))

    step = F.greatest(F.lit(-_MOST), F.least(F.lit(_MOST), F.floor(F.col("score") / _STEP)))
    steps = judged.where(F.col("rule").isNotNull() & held_out).groupBy(step.alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") != "allow").alias("blocked")).collect()
    looks_allowed = F.col("score") >= _limit({r["step"]: (r["allowed"], r["blocked"]) for r in steps})
    return (judged.withColumn("verdict", F.coalesce("verdict", F.when(looks_allowed, "allow").otherwise("block")))
            .select(*sites.drop("score").columns, "score"))


def _limit(steps: dict[int, tuple[int, int]]) -> float:
    """The score from which on URLs are allowed: where the shares of errors add up to least."""
    allowed, blocked = (sum(n[k] for n in steps.values()) for k in (0, 1))
    if not allowed or not blocked:
        return -float("inf") if not blocked else 0.0
    wrong_allowed, wrong_blocked = 0, blocked
    best = []
    order = sorted(steps)
    for step, following in zip(order, [*order[1:], _MOST + 1], strict=True):
        wrong_allowed += steps[step][0]
        wrong_blocked -= steps[step][1]
        # Any limit up to the next score does the same: take the one nearest to 0.
        limit = min(max(step + 1, 0), following)
        best.append((wrong_allowed / allowed + wrong_blocked / blocked, abs(limit), limit))
    return min(best)[2] * _STEP
