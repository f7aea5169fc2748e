"""Url filtering by explicit rules and, where none fits, by the reputation of the host.

Reputation is the share of good pages among those whose outcome is known. Hosts with few
known pages borrow from their registered domain, and domains from their suffix: each
level's share is shrunk toward its parent's through a beta-binomial prior whose strength
comes from the counts. A host is blocked only when even the upper bound of its posterior
is below the threshold, so unknown hosts stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from geohousing.llm.shrinkage import overall_share, prior_strength, shrunk
from geohousing.session import checkpoint_dir

LEAST_GOOD_SHARE = 0.5
#: standard deviations above the posterior mean
BOUND = 2.0
#: second-level labels under which domains are registered, where the suffix has two letters
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "mil", "ne", "net", "nom", "or", "org")
#: domains whose subdomains belong to different people
SHARED_DOMAINS = ("blogspot.com", "github.io", "gitlab.io", "netlify.app", "pages.dev", "vercel.app", "web.app", "wordpress.com")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (like ``example.net/en/``) that fits, and its verdict; else null.
    A rule fits its host, all subdomains, and paths that begin with its own."""
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        at = name.index("/")
        fits = ((host == name[:at]) | host.endswith("." + name[:at])) & path.startswith(name[at:])
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior of every ``host`` of ``pages`` (``outcome`` 1 good, 0 bad, null unknown):
    ``good_share`` and ``upper_bound``.

    Ports don't divide a domain. Numeric addresses are domains of their own that share an empty suffix.
    """
    checkpoint_dir(pages.sparkSession)
    name = F.regexp_replace("host", r":[0-9]*$", "")

    def last_labels(n: int) -> Column:
        return F.substring_index(name, ".", -n)

    address = name.rlike(r"^[0-9.]+$|^\[")
    two = last_labels(2)
    long_suffix = (two != name) & (two.isin(*SHARED_DOMAINS) | (
        (F.length(last_labels(1)) == 2) & F.substring_index(two, ".", 1).isin(*SECOND_LEVEL)))
    hosts = (pages.groupBy("host").agg(F.count("outcome").alias("n"), F.coalesce(F.sum("outcome"), F.lit(0)).alias("good"))
             .withColumns({"domain": F.when(address, name).when(long_suffix, last_labels(3)).otherwise(two),
                           "suffix": F.when(address, "").when(long_suffix, two).otherwise(last_labels(1))}).checkpoint())
    overall = F.lit(overall_share(hosts))
    suffixes = _posterior(hosts.groupBy("suffix"), lambda c: c.withColumns({"share": overall, "variance": F.lit(0.0)}))
    domains = _posterior(hosts.groupBy("suffix", "domain"), lambda c: c.join(suffixes, "suffix")).drop("suffix")
    shares = _posterior(hosts.groupBy("domain", "host"), lambda c: c.join(domains, "domain"))
    return shares.select("host", F.col("share").alias("good_share"),
                         (F.col("share") + BOUND * F.sqrt("variance")).alias("upper_bound"))


def _posterior(groups: GroupedData, with_parent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Posterior ``share`` and ``variance`` of each group, from its counts and its parent's; what
    isn't known of the parent isn't known of a group that leans on it either."""
    counts = with_parent(groups.agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    strength = prior_strength(counts, "share")
    share, rows = shrunk("share", strength), F.col("n") + strength
    variance = share * (1 - share) / (rows + 1) + F.pow(strength / rows, 2) * F.col("variance")
    return counts.withColumns({"share": share, "variance": variance}).drop("n", "good")


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Verdict on every page (``page_id``, ``url``, ``outcome``): ``page_id``, ``host``, ``path``,
    ``rule``, ``verdict`` (allow or block), ``good_share``, ``upper_bound``.

    Null urls and those without ``://`` share the empty host. The tables of hosts and rules
    join by equality; a host with a third of all pages is split by adaptive execution.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("outcome").cast("long").alias("outcome"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    reputation = F.when(F.col("upper_bound") < LEAST_GOOD_SHARE, "block").otherwise("allow")
    return parts.join(host_reputation(parts), "host").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, reputation).alias("verdict"), "good_share", "upper_bound")


def outcomes_from_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``pages`` with the ``outcome`` of the document that they show: the quality label of the
    document whose number is the last one in the url's path. Contradictory labels don't count."""
    number = F.regexp_extract(url_parts(F.col("url"))[1], r"/([0-9]{1,18})(?:\.[a-z]+)?/?$", 1)
    known = (labels.where("quality IN (0, 1)").groupBy(F.col("doc_id").alias("_shown")).agg(F.avg("quality").alias("outcome"))
             .where("outcome IN (0, 1)"))
    return (pages.select("page_id", "url", F.when(number != "", number).cast("long").alias("_shown"))
            .join(known, "_shown", "left").select("page_id", "url", "outcome"))
