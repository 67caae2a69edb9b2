"""Resolve the public suffix and registered domain of each host from a rule table.

Rules use Public Suffix List syntax: ``co.uk`` is a suffix, the wildcard ``*.ck`` makes every name directly under
``ck`` a suffix, and ``!www.ck`` is an exception. Exceptions take precedence, followed by the matching rule with
the most labels. If no rule matches, the suffix is the last label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.operators.lookups import join_side
from gatelens.sources.scratch import materialize

# Common second-level labels under country-code TLDs, as in co.uk or com.tr.
SECOND_LEVELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)


def default_suffix_rules(spark: SparkSession) -> DataFrame:
    """Return fallback rules that combine each of ``SECOND_LEVELS`` with every two-letter code."""
    code = F.expr("char(ascii('a') + id DIV 26) || char(ascii('a') + id % 26)").alias(
        "code"
    )
    country_codes = spark.range(0, 26 * 26, numPartitions=1).select(code)
    combinations = country_codes.select(
        F.explode(F.lit(list(SECOND_LEVELS))).alias("label"), "code"
    )
    return combinations.select(F.concat_ws(".", "label", "code").alias("rule"))


def with_suffix_and_domain(hosts: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Add ``suffix`` and ``domain`` to a materialized DataFrame with one row per lowercase ``host``.

    The first column of ``rule_lines`` holds one rule per row. Blank lines, nulls and ``//`` comments are ignored, so
    the Public Suffix List file can be read as text. Hostnames are compared verbatim after stripping the user info,
    port and trailing dot. A public suffix is its own domain. An IP address is its own domain and has an empty suffix.
    """
    rules = materialize(_parse_rules(rule_lines))
    max_labels = rules.agg(F.max("n_labels")).first()[0] or 1
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    candidates = F.array_distinct(
        F.array(
            *[F.substring_index(hostname, ".", -n) for n in range(1, max_labels + 1)]
        )
    )
    matches = join_side(
        hosts.withColumn("ending", F.explode(candidates)),
        rules,
        ["ending"],
        spread_by="host",
    )
    label_count = F.col("n_labels") + F.col("more")
    suffix_label_count = F.coalesce(
        F.min(F.when(F.col("more") < 0, label_count)), F.max(label_count), F.lit(1)
    )
    hosts = matches.groupBy(*hosts.columns).agg(suffix_label_count.alias("n_labels"))

    is_ip = hostname.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    suffix, domain = (
        F.call_function("substring_index", hostname, F.lit("."), -F.col("n_labels") - n)
        for n in (0, 1)
    )
    outputs = {
        "suffix": F.when(is_ip, "").otherwise(suffix),
        "domain": F.when(is_ip, hostname).otherwise(domain),
    }
    return hosts.withColumns(outputs).drop("n_labels")


def _parse_rules(rule_lines: DataFrame) -> DataFrame:
    """Parse each rule into the ``ending`` to match, its ``n_labels``, and the suffix's label count delta (``more``)."""
    rules = rule_lines.select(
        F.lower(F.regexp_extract(rule_lines[0], r"^\s*(\S*)", 1)).alias("rule")
    )
    rule = F.col("rule")
    join_key = F.regexp_replace(rule, r"^(\*\.|!)", "")
    delta = F.when(rule.startswith("*."), 1).when(rule.startswith("!"), -1).otherwise(0)
    rules = rules.filter((rule != "") & ~rule.startswith("//")).distinct()
    return rules.select(
        join_key.alias("ending"),
        F.size(F.split(join_key, r"\.")).alias("n_labels"),
        delta.alias("more"),
    )
