"""Filter pages by URL, applying explicit rules first and then host reputation.

A host's reputation is its rate of bad pages under a beta-binomial model. Most hosts have few
labelled pages, so a host's prior is centred on its registered domain, the domain's on its public
suffix, and the suffix's on the whole web. The strength of each prior is estimated from the data
by the method of moments (empirical Bayes). A host is blocked only if the lower bound of its
posterior exceeds the threshold, so a single bad page is not enough to block it.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    unhex,
    when,
    xxhash64,
)

from cropclimate.llm import heuristics
from cropclimate.llm.frames import materialize, text_function

ALLOW, BLOCK = "allow", "block"

# Common second-level labels under country-code TLDs, as in co.uk and com.br.
_SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
# Keywords that indicate gambling, adult and pharmaceutical spam.
_SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_LEVELS = ("host", "domain", "suffix", "web")
# Prior strength as a pseudo-count of pages: minimum, fallback for insufficient data, and maximum.
_WEAKEST_PRIOR = 1.0
_DEFAULT_PRIOR = 10.0
_STRONGEST_PRIOR = 200.0
_MAX_HOT_HOSTS = 10_000


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``. Like the host, it is empty if ``://`` is missing."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a ``(rule, verdict)`` struct for the longest matching rule; block rules win ties."""
    result_type = "struct<rule: string, verdict: string>"
    cases = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(result_type),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        )
    ]
    return coalesce(*cases, lit(None).cast(result_type))


def _with_host_hierarchy(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add ``domain``, ``suffix`` and ``web``. An IP address is its own domain, with no suffix."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    last_two_labels = substring_index(hostname, ".", -2)
    is_country_suffix = last_two_labels.rlike(
        rf"^({'|'.join(_SECOND_LEVEL_LABELS)})\.[a-z]{{2}}\z"
    )
    has_long_suffix = is_country_suffix | last_two_labels.isin(*suffixes)
    is_ip = hostname.rlike(r"^(\[.*|[\d.]*)\z")
    domain = when(is_ip, hostname).when(
        has_long_suffix, substring_index(hostname, ".", -3)
    )
    suffix = when(is_ip, "").when(has_long_suffix, last_two_labels)
    return hosts.withColumns(
        {
            "domain": domain.otherwise(last_two_labels),
            "suffix": suffix.otherwise(substring_index(hostname, ".", -1)),
            "web": lit(""),
        }
    )


def _estimate_prior_strength(children: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the prior strength, in pages, from the overdispersion among siblings."""
    group_stats = (
        children.filter("trials > 0")
        .groupBy(*parent_keys)
        .agg(
            expr("count(*) - 1 AS freedom"),
            expr("sum(bad) / sum(trials) AS rate"),
            expr(
                "sum(bad * bad / trials) - sum(bad) * sum(bad) / sum(trials) AS scatter"
            ),
            expr("sum(trials) - sum(trials * trials) / sum(trials) AS weight"),
        )
    )
    excess_variance, max_excess = group_stats.select(
        expr("sum(scatter - rate * (1 - rate) * freedom)"),
        expr("sum(rate * (1 - rate) * (weight - freedom))"),
    ).first()
    if max_excess is None or max_excess < 1:
        return _DEFAULT_PRIOR
    strength = (
        max_excess / excess_variance - 1 if excess_variance > 0 else _STRONGEST_PRIOR
    )
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _compute_posteriors(children: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the posterior ``rate`` and ``evidence`` to the lowest level's ``trials`` and ``bad``."""
    _, *parent_keys = levels
    if parent_keys:
        strength = _estimate_prior_strength(children, parent_keys)
        # Downweight large children so each contributes at most as much as one draw from the prior.
        discount = (strength + 1) / (strength + col("trials"))
        totals = [F.sum(discount * col(name)).alias(name) for name in ("trials", "bad")]
        parents = _compute_posteriors(
            materialize(children.groupBy(*parent_keys).agg(*totals)), parent_keys
        )
        priors = materialize(parents.select(*parent_keys, col("rate").alias("prior")))
        children = children.join(priors, parent_keys)
    else:
        strength = _WEAKEST_PRIOR
        children = children.withColumn("prior", lit(0.5))
    evidence = col("trials") + strength
    rate = (col("bad") + strength * col("prior")) / evidence
    return children.withColumns({"rate": rate, "evidence": evidence})


def host_reputation(
    outcomes: DataFrame, z: float = 1.645, suffixes: Collection[str] = ()
):
    """Return ``(host, domain, suffix, pages, labelled, bad, bad_rate, lower_bound)`` per host.

    ``outcomes`` has ``url`` and a boolean ``is_bad``; every row counts, including duplicates. A
    null ``is_bad`` marks an unlabelled page, and a host with no labelled pages inherits its
    domain's rate. ``lower_bound`` is the Wilson bound at ``z`` posterior standard deviations, which
    stays between 0 and 1. ``suffixes`` lists additional two-label suffixes, such as blog platforms.
    """
    hosts = outcomes.groupBy(url_host("url").alias("host")).agg(
        count("*").alias("pages"),
        count("is_bad").cast("double").alias("trials"),
        count_if("is_bad").cast("double").alias("bad"),
    )
    rate = col("rate")
    z2_over_n = z * z / (col("evidence") + 1)
    margin = sqrt(
        greatest(z2_over_n * rate * (1 - rate), lit(0)) + z2_over_n * z2_over_n / 4
    )
    return _compute_posteriors(
        materialize(_with_host_hierarchy(hosts, suffixes)), _LEVELS
    ).select(
        *_LEVELS[:-1],
        "pages",
        col("trials").cast("long").alias("labelled"),
        col("bad").cast("long"),
        rate.alias("bad_rate"),
        ((rate + z2_over_n / 2 - margin) / (1 + z2_over_n)).alias("lower_bound"),
    )


def _with_reputation(pages: DataFrame, reputation: DataFrame) -> DataFrame:
    """Join host reputation, broadcasting hot hosts and salting their keys to avoid shuffle skew."""
    reputation = materialize(reputation)
    total_pages = reputation.select(F.sum("pages")).first()[0] or 0
    is_hot = col("pages") * _MAX_HOT_HOSTS > total_pages
    join_key = unhex(md5("host")).alias("key")
    metrics = struct("bad_rate", "lower_bound")
    hot_hosts = broadcast(
        reputation.filter(is_hot).select(join_key, metrics.alias("hot"))
    )
    cold_hosts = reputation.filter(~is_hot).select(join_key, metrics.alias("cold"))
    salted_key = xxhash64(*pages.columns).cast("string").cast("binary")
    return (
        pages.select("*", join_key)
        .join(hot_hosts, "key", "left")
        .withColumn("key", when(col("hot").isNull(), col("key")).otherwise(salted_key))
        .join(cold_hosts, "key", "left")
        .select(*pages.columns, inline(array(coalesce("hot", "cold"))))
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, bad_rate, lower_bound)`` for every row.

    If no rule matches, a page is blocked when its host's lower bound is above ``max_bad_rate``.
    Hosts missing from the :func:`host_reputation` output are allowed. URLs that are null or lack
    ``://`` share the empty host. Duplicate rows and null ids are preserved.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    rule = match_rule(col("host"), col("path"), rules)
    reputation_verdict = when(col("lower_bound") > max_bad_rate, BLOCK).otherwise(ALLOW)
    return _with_reputation(parsed, reputation).select(
        *parsed.columns,
        rule["rule"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "lower_bound",
    )


def extract_visible_text(html: Column | str) -> Column:
    """Strip scripts, styles, navigation, titles, comments and tags, leaving one block per line."""
    hidden_pattern = r"(?is)<(script|style|nav|title)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)"
    visible_html = regexp_replace(html, hidden_pattern, "")
    lines = regexp_replace(
        visible_html, r"(?i)</?(p|div|br|li|tr|h[1-6]|footer)\b[^<>]*>", "\n"
    )
    return regexp_replace(lines, r"<[^<>]*>|&#?\w+;", " ")


def label_pages(pages: DataFrame) -> DataFrame:
    """Derive weak ``(url, is_bad)`` labels from ``html`` for unlabelled crawls.

    A page is bad if it contains a spam word or fails a majority vote of the quality rules.
    Individual labels are noisy, which is why they are pooled by host. Null and blank pages, and
    pages on which the rules abstain or tie, stay unlabelled.
    """

    def is_low_quality(text: str) -> bool | None:
        net_votes = sum(heuristics.apply_labellers(heuristics.read_text(text).profile))
        return net_votes < 0 if net_votes else None

    texts = pages.select("url", extract_visible_text("html").alias("text"))
    is_spam = col("text").rlike(rf"(?iU)\b({'|'.join(_SPAM_WORDS)})\b")
    is_bad = is_spam | text_function(is_low_quality, "boolean")("text")
    return texts.select("url", is_bad.alias("is_bad"))
