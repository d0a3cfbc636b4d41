"""URL filtering by the reputation of hosts.

Labelled pages say how often a host's content is bad. Few hosts have many labels, so their shares are shrunk: a host's towards its
registered domain's, that towards its suffix's, and that towards the share of all pages. At each level the beta-binomial
prior's weight is estimated from how much groups differ beyond chance. A url is blocked when even the lower bound of its
host's bad share passes a limit. Fixed rules for hosts and paths come before any reputation.

Everything is built from DataFrame functions; a host with very many pages is summed before the shuffle and joined as one row.

Defined results: a null url, or one without ://, has an empty host and path; hosts without labels take their parents' share; pages that
repeat an id are judged like any others, and their labels count once for each; null outcomes are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storeledger.session import written

#: Host, path and verdict of fixed rules. A rule fits its host with all subdomains, and paths that start with its own.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to the next ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(rules: tuple[tuple[str, str, str], ...], value: int | None) -> Column:
    """The longest fitting rule's text, or its verdict."""
    out = F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        out = F.when(fits, F.lit(verdict if value else host + path)).otherwise(out)
    return out


def registered_domain(host: str) -> Column:
    """The part of a host that someone registered: the last two labels, or three under a country's own second level, such as co.uk."""
    return F.coalesce(F.nullif(F.regexp_extract(host, r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$", 1), F.lit("")), F.col(host))


def _shrunk(groups: DataFrame, parents: DataFrame | None, level: str, parent: str | None) -> DataFrame:
    """For each group, the parameters bad and good of its posterior, with the parent's mean as the prior's. A group without labels has its prior."""
    share, n = F.coalesce(F.try_divide("all_bad", "all"), F.lit(0.0)), F.col("n")
    total = groups.agg(F.sum("n").alias("all"), F.sum("bad").alias("all_bad"), F.sum(n * n).alias("squares"), F.count_if(n > 0).alias("groups"))
    # The correlation of two pages of one group, from the spread of the groups' shares beyond what chance makes.
    apart = F.when(n > 0, n * F.pow(F.try_divide("bad", "n") - share, 2))
    spread = groups.crossJoin(F.broadcast(total)).groupBy("all", "all_bad", "squares", "groups").agg(F.coalesce(F.sum(apart), F.lit(0.0)).alias("spread"))
    chance, free = F.greatest(share * (1 - share), F.lit(1e-6)), F.col("groups") - 1
    pairs = F.col("all") - F.coalesce(F.try_divide("squares", "all"), F.lit(0.0)) - free
    alike = F.least(F.greatest((F.col("spread") / chance - free) / F.greatest(pairs, F.lit(1.0)), F.lit(0.002)), F.lit(0.9))
    weight = spread.select(((1 - alike) / alike).alias("weight"), share.alias("overall"))
    joined = groups.crossJoin(F.broadcast(weight))
    mean = F.col("overall")
    if parents is not None:
        joined = joined.join(parents.select(F.col(parent), (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("parent_mean")), parent, "left")
        mean = F.coalesce("parent_mean", "overall")
    keep = [level] + [c for c in ("domain", "suffix") if c in groups.columns and c != level]
    return joined.select(*keep, (F.col("weight") * mean + F.col("bad")).alias("alpha"), (F.col("weight") * (1 - mean) + n - F.col("bad")).alias("beta"))


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """host, with alpha and beta of the posterior of its share of bad pages, for every host; one without labelled pages is judged by its domain.

    pages has page_id and host; outcomes has page_id and bad (0 or 1).
    """
    known = outcomes.where("bad is not null").select("page_id", "bad")
    counts = F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    hosts = pages.join(known, "page_id", "left").groupBy("host").agg(*counts).withColumn("domain", registered_domain("host"))
    # All levels are summed from one row per host.
    hosts = written(hosts.withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")), "hosts")
    sums = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums), None, "suffix", None)
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*sums), suffixes, "domain", "suffix")
    return _shrunk(hosts, domains, "host", "domain").select("host", "alpha", "beta")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, limit: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and bad_share, the lower bound of the host's share of bad pages."""
    urls = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    total = F.col("alpha") + F.col("beta")
    mean = F.col("alpha") / total
    bound = F.greatest(mean - deviations * F.sqrt(mean * (1 - mean) / (total + 1)), F.lit(0.0)).alias("bad_share")
    known = host_reputation(urls, outcomes).select("host", bound)
    judged = urls.join(known, "host", "left")
    by_host = F.when(F.col("bad_share") > limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", _rule(rules, None).alias("rule"), F.coalesce(_rule(rules, 1), by_host).alias("verdict"), "bad_share")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every stored page; a page is bad if its document is labelled toxic or of low quality."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when(F.coalesce("toxic", "quality").isNotNull(), 0)
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))
