"""Filter pages by URL using allow/block rules, falling back to host reputation. Uses only built-in Spark functions.

Most hosts have too few labelled pages for a reliable estimate, so the bad-page rate is smoothed hierarchically: host
towards registered domain, domain towards public suffix, and suffix towards the whole crawl. Each level uses a
beta-binomial prior whose strength is estimated from the overdispersion among groups with the same parent.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.expressions import ascii_lower
from topicmill.llm.rows import pack, unpack
from topicmill.operators.skew import lookup_join, with_group_aggregates
from topicmill.storage.scratch import stage

# Common multi-label public suffixes. Pass the full Public Suffix List for a production crawl.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

HOST_LEVELS = ("suffix", "domain", "site")
DEFAULT_STRENGTH = 10.0
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0
"""Prior strength in pseudo-counts: the default when no two sibling groups have labels, and the bounds on an estimate."""


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add ``host, path, rule, bad_share, bad_share_bound`` and an allow/block ``verdict`` to every row of ``pages``.

    A rule such as ``example.org/en/`` matches URLs on that host or its subdomains that have the given path prefix. The
    longest matching rule wins; ties prefer block rules, then the lexicographically last rule. If no rule matches, a
    page is blocked when its :func:`host_reputation`, estimated from ``outcomes`` (``url, bad``), puts the bad-page rate
    above ``max_bad_share`` at the given ``confidence``.

    URLs that are null or lack ``://`` get an empty host and path and share one reputation. Duplicate rows are kept.
    Other columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    parsed_pages = pack(
        pages,
        extract_host(F.col("url")).alias("host"),
        path(F.col("url")).alias("path"),
    )
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    labelled = outcomes.select("url", F.col("bad").cast("boolean"))
    reputation = host_reputation(labelled.union(unlabelled), confidence, suffixes)
    reputation = stage(
        reputation.select("site", "bad_share", "bad_share_bound"), "reputation"
    )
    scored = lookup_join(
        parsed_pages.withColumn("site", _normalize_host(F.col("host"))),
        reputation,
        ["site"],
    )

    rules = sorted(
        [(len(rule), False, rule) for rule in allow]
        + [(len(rule), True, rule) for rule in block]
    )
    rule_matches = [F.when(_matches_rule(rule), rule) for _, _, rule in reversed(rules)]
    scored = scored.withColumn(
        "rule", F.coalesce(*rule_matches, F.lit(None).cast("string"))
    )
    exceeds_threshold = F.col("bad_share_bound") > max_bad_share
    is_blocked = F.when(F.col("rule").isNull(), exceeds_threshold).otherwise(
        F.col("rule").isin(list(block))
    )
    verdict = F.when(is_blocked, "block").otherwise("allow")
    return unpack(
        scored, "host", "path", "rule", "bad_share", "bad_share_bound", verdict=verdict
    )


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute ``site, domain, suffix, n_labelled, bad_share, bad_share_bound`` per site from ``url, bad`` rows.

    A site is a host without user info, port or trailing dot. ``bad_share`` is its posterior mean, and the bound is the
    Wilson lower bound for that mean and the posterior's effective sample size. Rows with a null ``bad`` add their site
    without contributing a label, and duplicate rows are counted separately. With no labels at all, every share is 0.5.
    """
    counts = F.count("bad").alias("site_n"), F.count_if("bad").alias("site_bad")
    sites = stage(
        _with_domain_and_suffix(
            outcomes.groupBy(
                _normalize_host(extract_host(F.col("url"))).alias("site")
            ).agg(*counts),
            suffixes,
        )
    )
    for level in HOST_LEVELS[:-1]:
        totals = {f"{level}_n": (F.sum, "site_n"), f"{level}_bad": (F.sum, "site_bad")}
        sites = with_group_aggregates(sites, [level], "site", **totals)
    sites = stage(sites, "sites")
    n_labelled, n_bad = (
        total or 0 for total in sites.agg(F.sum("site_n"), F.sum("site_bad")).first()
    )
    sites = sites.withColumns({"crawl_n": F.lit(n_labelled), "crawl_bad": F.lit(n_bad)})

    strengths = (
        sites.filter(F.col("site_n") > 0)
        .agg(*map(_estimate_prior_strength, ("crawl", *HOST_LEVELS), HOST_LEVELS))
        .first()
    )
    bad_share = F.lit((n_bad + 0.5) / (n_labelled + 1))
    for level, strength in zip(HOST_LEVELS, strengths):
        bad_share = (F.col(f"{level}_bad") + strength * bad_share) / (
            F.col(f"{level}_n") + strength
        )

    z = NormalDist().inv_cdf(confidence)
    mean = F.col("bad_share")
    n_eff = F.col("n_labelled") + strengths[-1] + 1
    lower_bound = (
        n_eff * mean + z**2 / 2 - z * F.sqrt(n_eff * mean * (1 - mean) + z**2 / 4)
    ) / (n_eff + z**2)
    scored = sites.select(
        "site",
        "domain",
        "suffix",
        F.col("site_n").alias("n_labelled"),
        bad_share.alias("bad_share"),
    )
    return scored.withColumn("bad_share_bound", lower_bound)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """Extract the URL path: the text after the host (see :func:`extract_host`) up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _matches_rule(rule: str) -> Column:
    host, slash, path_prefix = rule.partition("/")
    return F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
        "path"
    ).startswith(slash + path_prefix)


def _with_domain_and_suffix(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``suffix`` (longest match, else the last label) and the registered ``domain``. IP addresses have no suffix."""
    site = F.col("site")
    lengths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    n_labels = F.coalesce(
        *(
            F.when(F.substring_index(site, ".", -n).isin(list(suffixes)), n)
            for n in lengths
        ),
        F.lit(1),
    )
    suffix, domain = (
        F.call_function("substring_index", site, F.lit("."), -n)
        for n in (n_labels, n_labels + 1)
    )
    is_ip_address = site.rlike(r"^(\[|[\d.]*\z)")
    return sites.withColumns(
        {
            "suffix": F.when(is_ip_address, "").otherwise(suffix),
            "domain": F.when(is_ip_address, site).otherwise(domain),
        }
    )


def _estimate_prior_strength(parent: str, child: str) -> Column:
    """Build an aggregate over labelled sites that estimates prior strength from the variance of child rates per parent.

    Uses the beta-binomial method of moments (Kleinman, 1973). Each site is weighted by its share of the labelled pages
    in its ``child``-level group.
    """
    n = F.col(f"{child}_n")
    parent_n = F.col(f"{parent}_n")
    child_rate = F.col(f"{child}_bad") / n
    parent_rate = F.col(f"{parent}_bad") / parent_n
    weight = F.col("site_n") / n
    sampling_var = parent_rate * (1 - parent_rate) * (1 - n / parent_n)
    excess_var = F.sum(weight * (n * (child_rate - parent_rate) ** 2 - sampling_var))
    correlation = F.coalesce(
        F.try_divide(excess_var, F.sum(weight * sampling_var * (n - 1))),
        F.lit(1 / (DEFAULT_STRENGTH + 1)),
    )
    return F.greatest(
        1 / F.greatest(correlation, F.lit(1 / (MAX_STRENGTH + 1))) - 1,
        F.lit(MIN_STRENGTH),
    )
