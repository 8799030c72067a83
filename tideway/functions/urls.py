"""Page-URL parts as column expressions: host, registrable domain, landing URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of a URL: after the first '://' up to '/', '?', '#', ':' or white space, lower-cased.

    NULL when the URL is NULL or has no scheme separator. A regular
    expression is used instead of `parse_url`, which rejects URLs with spaces
    or pipes that real tracking data contains.
    """
    return F.when(
        F.contains(url, F.lit("://")), F.lower(F.regexp_extract(url, r"://([^/?#:\s]*)", 1))
    )


def registrable_domain(host: Column) -> Column:
    """Registrable domain of a host under the default public-suffix rule.

    A host under a top-level label that has no listed multi-label suffix (as
    every `.example` host) registers its last two labels; hosts with fewer
    than two labels have none.
    """
    return F.when(F.contains(host, F.lit(".")), F.substring_index(host, ".", -2))


def landing_url(tab_url: Column, path: Column) -> Column:
    """Landing page as reported: tab URL up to its first '.com', without
    'https://' and 'www.', then '.com' and the page path. NULL if either part is NULL.

    `substring_index` is used because `split` takes a regular expression in
    which '.' matches any character.
    """
    head = F.substring_index(tab_url, ".com", 1)
    head = F.replace(F.replace(head, F.lit("https://"), F.lit("")), F.lit("www."), F.lit(""))
    return F.concat(head, F.lit(".com"), path)


def with_registrable_domain(df: DataFrame, host: str, out: str, suffix_rules: DataFrame | None = None) -> DataFrame:
    """Add the registrable domain of column `host` as `out`, under a public-suffix rule list.

    `suffix_rules` has one column `rule` in the public-suffix list's format:
    `co.uk` (a suffix), `*.ck` (every label under `ck` is a suffix) and
    `!www.ck` (an exception: `www.ck` itself is registrable). The longest
    matching rule wins, an exception beats the rules it overrides, and a host
    matching no rule falls back to the default rule (its last label is the
    suffix). Without a rule list the default rule alone applies.

    Each distinct host is expanded into its label suffixes and matched to the
    rules with equi-joins; the rule list is broadcast, its size being fixed by
    the list (thousands of entries), not by the data.
    """
    if suffix_rules is None:
        return df.withColumn(out, registrable_domain(F.col(host)))
    rule = F.col("rule")
    exact = suffix_rules.where(~rule.startswith("*.") & ~rule.startswith("!")).select(rule.alias("_m"))
    wild = suffix_rules.where(rule.startswith("*.")).select(F.expr("substring(rule, 3)").alias("_m"))
    exc = suffix_rules.where(rule.startswith("!")).select(F.expr("substring(rule, 2)").alias("_m"))
    hosts = df.select(F.col(host).alias("_h")).where(F.col("_h").isNotNull()).distinct()
    hosts = hosts.withColumn("_labels", F.size(F.split("_h", r"\.")))
    cands = hosts.select("_h", "_labels", F.explode(F.sequence(F.lit(1), F.col("_labels"))).alias("_i"))
    cands = cands.withColumns({
        "_cand": F.expr("substring_index(_h, '.', -_i)"),
        "_parent": F.expr("case when _i > 1 then substring_index(_h, '.', 1 - _i) end"),
    })
    by_exact = cands.join(F.broadcast(exact), cands["_cand"] == F.col("_m")).select("_h", F.col("_i").alias("_len"))
    by_wild = cands.join(F.broadcast(wild), cands["_parent"] == F.col("_m")).select("_h", F.col("_i").alias("_len"))
    by_exc = cands.join(F.broadcast(exc), cands["_cand"] == F.col("_m")).select("_h", (F.col("_i") - 1).alias("_exc"))
    rules_len = by_exact.unionByName(by_wild).groupBy("_h").agg(F.max("_len").alias("_len"))
    exc_len = by_exc.groupBy("_h").agg(F.max("_exc").alias("_exc"))
    sized = hosts.join(rules_len, "_h", "left").join(exc_len, "_h", "left")
    sized = sized.withColumn("_suffix", F.coalesce(F.col("_exc"), F.col("_len"), F.lit(1)))
    domains = sized.select(
        "_h", F.expr("case when _labels > _suffix then substring_index(_h, '.', -(_suffix + 1)) end").alias(out)
    )
    return df.join(domains, df[host] == domains["_h"], "left").drop("_h")
