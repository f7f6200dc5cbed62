"""URL filter: fixed rules first, then the reputation of the host.

Reputation comes from pages whose outcome is known, good or bad. Most hosts have
few of those, so each host's share of bad pages is shrunk towards that of its
registered domain, the domain's towards that of its suffix, and the suffix's
towards that of all pages. Each step is a beta-binomial model: what stands above
gives the prior's mean, and how much the groups of a level differ beyond chance
gives the prior's weight, by the method of moments. The suffix is the longest public
one, such as co.uk, and the registered domain has one label more. A page is blocked if its
host's share of bad pages exceeds a limit with high posterior probability.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host, start of the path and verdict; a rule holds for the host and its subdomains.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
#: Share of bad pages that a host may have.
MOST_BAD = 0.25
#: Standard deviations between a posterior mean and its lower bound (one-sided 95 %).
BOUND = 1.645
#: A prior weighs as much as so many pages at least and at most; the most counts where hosts don't differ at all.
WEIGHTS = (2.0, 1000.0)
LEVELS = ("suffix", "domain", "host")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, upper, upper.lower()), path


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for rule_host, start, outcome in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(start)
        rule = F.when(fits, F.lit(rule_host + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(outcome)).otherwise(verdict)
    return rule, verdict


def public_suffixes() -> list[str]:
    """Rules of the public suffix list: ``*`` stands for any label, ``!`` marks an exception."""
    with open(os.path.join(os.path.dirname(__file__), "public_suffixes.txt"), encoding="utf-8") as file:
        return [line.strip() for line in file if line.strip() and not line.startswith("//")]


def with_registered_domain(hosts: DataFrame, suffixes: list[str] | None = None) -> DataFrame:
    """``hosts`` (a row per host) with suffix and domain; a port doesn't count. Without a rule, the last label is the suffix."""
    # An exception's suffix is the rule without its first label.
    rules = [(rule.lstrip("!"), rule.count(".") + (rule[0] != "!"), rule[0] == "!")
             for rule in (public_suffixes() if suffixes is None else suffixes)]
    rules = hosts.sparkSession.createDataFrame(rules, "_key string, _labels int, _exception boolean")
    labels = F.split(F.regexp_replace("host", ":[0-9]*$", ""), r"\.")

    def last(n: Column) -> Column:
        return F.slice(labels, F.size(labels) - n + 1, n)

    keys = F.flatten(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array(
        F.array_join(last(n), "."), F.array_join(F.concat(F.array(F.lit("*")), last(n - 1)), "."))))
    known = (hosts.select("host", F.explode(keys).alias("_key")).join(F.broadcast(rules), "_key").groupBy("host")
             .agg(F.coalesce(F.max(F.when(F.col("_exception"), F.col("_labels"))), F.max("_labels")).alias("_labels")))
    size = F.coalesce("_labels", F.lit(1))
    return (hosts.join(known, "host", "left").withColumn("suffix", F.array_join(last(size), "."))
            .withColumn("domain", F.array_join(last(F.least(size + 1, F.size(labels))), ".")).drop("_labels"))


def host_reputation(outcomes: DataFrame, suffixes: list[str] | None = None,
                    prior_pages: tuple[float, float] = WEIGHTS) -> DataFrame:
    """Posterior of each host's share of bad pages, from outcomes (host, bad 0 or 1, null if unknown).

    Returns host, pages (with known outcome), bad_pages, mean and lower_bound.
    Hosts without known outcomes get what their domain or suffix gives.
    suffixes: rules as in the public suffix list, which is the default. prior_pages: the least and the
    most pages that a prior may weigh as much as; (0, infinity) is not allowed, as a prior needs some finite weight.
    """
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("host_n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("host_bad")))
    hosts = with_registered_domain(hosts, suffixes)
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("host_n").alias("domain_n"), F.sum("host_bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"), F.sum("domain_bad").alias("suffix_bad"))
    pages, bad = suffixes.agg(F.sum("suffix_n"), F.sum("suffix_bad")).first()
    overall = (float(bad or 0) + 0.5) / (float(pages or 0) + 1)

    def shrunk(groups: DataFrame, level: str, above: Column) -> DataFrame:
        """Adds the posterior's parameters at a level whose groups have the prior mean ``above``."""
        n, k = F.col(f"{level}_n"), F.col(f"{level}_bad")
        groups = groups.withColumn("_prior", above)
        chance = F.col("_prior") * (1 - F.col("_prior"))
        # Of a group of n pages the squared distance is chance * (1 / n + (1 - 1 / n) / (weight + 1)) on average.
        excess, scale = groups.where(n > 0).agg(
            F.sum(n * (k / n - F.col("_prior")) ** 2 - chance), F.sum(chance * (n - 1))).first()
        within = (excess or 0) / scale if scale else 0
        weight = min(max(1 / within - 1 if within > 0 else prior_pages[1], prior_pages[0]), prior_pages[1])
        return (groups.withColumn(f"{level}_weight", n + weight)
                .withColumn(f"{level}_mean", (k + weight * F.col("_prior")) / (n + weight)).drop("_prior"))

    suffixes = shrunk(suffixes, "suffix", F.lit(overall))
    domains = shrunk(domains.join(suffixes.select("suffix", "suffix_mean"), "suffix"), "domain", F.col("suffix_mean"))
    hosts = shrunk(hosts.join(domains.select("domain", "domain_mean"), "domain"), "host", F.col("domain_mean"))
    mean, weight = F.col("host_mean"), F.col("host_weight")
    return hosts.select("host", F.col("host_n").alias("pages"), F.col("host_bad").alias("bad_pages"), mean.alias("mean"),
                        F.greatest(F.lit(0.0), mean - BOUND * F.sqrt(mean * (1 - mean) / (weight + 1))).alias("lower_bound"))


def judge_urls(pages: DataFrame, rules=RULES, most_bad: float = MOST_BAD) -> DataFrame:
    """Verdict on every url of pages (page_id, url, bad: 1, 0 or null if unknown).

    Returns a row per row: page_id, host, path, rule (null if none fits), verdict
    (allow or block), lower_bound of the host's share of bad pages. A url that is
    null or has no ``://`` has an empty host, which is judged like any other.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"), "bad")
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    # There is a row for each host on the right; a host with very many pages is split on the left.
    return (parsed.join(host_reputation(parsed).select("host", "lower_bound"), "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("lower_bound") > most_bad, "block").otherwise("allow")).alias("verdict"),
                    "lower_bound"))


def page_verdicts(spark, tables: str) -> DataFrame:
    """Verdict on every page's url. A page shows the document that its path names; low quality or toxicity of that one is bad."""
    pages, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("pages", "labels"))
    known = (labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("_shown"))
             .agg(F.max(F.greatest(1 - F.col("quality"), F.col("toxic"))).cast("int").alias("bad")))
    shown = F.expr("try_cast(regexp_extract(url, '^[^?#]*/([0-9]+)', 1) AS bigint)")
    return judge_urls(pages.select("page_id", "url", shown.alias("_shown")).join(known, "_shown", "left"))
