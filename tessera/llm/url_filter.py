"""Judge urls by host and path rules and, where none fits, by the record of their path template.

The urls of a host form a tree of path segments.  Segments that seldom recur become wildcards, unless
their labels tell them from the others, so that the tree keeps the site's layout rather than its pages.  Branches under the same
parent that are labelled alike are merged, which gives each more labels to be judged by, and a
template is rejected when its share of bad labels, smoothed towards that of all urls, is too high.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """The path after the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = (host == domain) | host.endswith("." + domain)
        found = F.when(fits & path.startswith("/" + start), F.lit(rule)).otherwise(found)
    return found


def _form(segment: Column) -> Column:
    """A path segment with runs of digits, and long hexadecimal names, as wildcards."""
    plain = F.regexp_replace(segment, r"(?<![^/])(?=[0-9a-fA-F-]*[0-9])[0-9a-fA-F-]{16,}(?![^/.])", "*")
    return F.regexp_replace(plain, r"[0-9]+", "*")


def _together() -> Column:
    """Bad share of all siblings, from their sums ``all_bad`` and ``all_labels``."""
    return F.coalesce(F.col("all_bad") / F.nullif("all_labels", F.lit(0)), F.lit(0.0))


def _distance(labels: str, bad: str) -> Column:
    """How far a number of bad labels lies from what the share of all siblings lets expect."""
    return F.abs(F.col(bad) - _together() * F.col(labels))


def _error(labels: str) -> Column:
    """Standard error of the number of bad labels among so many."""
    return F.sqrt(_together() * (1 - _together()) * F.col(labels))


def path_templates(urls: DataFrame, least_urls: int = 20, least_labels: int = 5, alike: float = 2.0, strength: float = 20.0) -> DataFrame:
    """Path templates of all hosts and their records: ``host``, ``path``, ``template`` and ``bad_share``.

    ``urls`` has ``host``, ``path`` and ``bad`` (null where unlabelled).  A segment without digits stays as it
    is if at least ``least_urls`` of the host's urls have it at that depth.  Any segment stays if it has
    ``least_labels`` labels and its bad share is unlike that of all urls there.  Else its digits become wildcards;
    if the form that this gives neither recurs nor stands out, the whole segment does.  A branch merges with its
    siblings if its bad share is like theirs together.  Shares are alike if they lie within ``alike`` standard errors.
    ``strength`` is the number of labels that the share over all urls counts for in ``bad_share``.
    """
    paths = urls.groupBy("host", "path").agg(F.count("*").alias("urls"), F.count("bad").alias("labels"), F.count_if("bad").alias("bad"))
    steps = paths.select("*", F.posexplode(F.split("path", "/")).alias("depth", "segment"))
    sums = [F.sum(x).alias(x) for x in ("urls", "labels", "bad")]
    seen = steps.groupBy("host", "depth", "segment").agg(*sums).withColumn("form", _form(F.col("segment")))
    forms = seen.groupBy("host", "depth", "form").agg(*sums)
    level = forms.groupBy("host", "depth").agg(F.sum("labels").alias("all_labels"), F.sum("bad").alias("all_bad"))
    # A count can't come closer to its expectation than half a label, which matters where labels are few.  A page's own
    # label tells nothing about its section, and taking it out would hide it from the section's other pages.
    differs = (F.col("labels") >= least_labels) & (_distance("labels", "bad") - 0.5 > alike * _error("labels"))
    recurs = F.col("urls") >= least_urls
    forms = forms.join(level, ["host", "depth"]).select("host", "depth", "form", F.when(recurs | differs, F.col("form")).otherwise("*").alias("rest"))
    # The same page numbers recur in every section, so only labels tell a numbered segment from the others.
    stays = (recurs & (F.col("segment") == F.col("form"))) | (F.col("segment") == "") | differs
    named = seen.join(level, ["host", "depth"]).join(forms, ["host", "depth", "form"]).select(
        "host", "depth", "segment", F.when(stays, F.col("segment")).otherwise(F.col("rest")).alias("name")
    )
    in_order = F.array_sort(F.collect_list(F.struct("depth", "name")))
    trees = steps.join(named, ["host", "depth", "segment"]).groupBy("host", "path").agg(in_order["name"].alias("names"))

    # A branch is told from its siblings by its last fixed segment.
    places = F.filter(F.sequence(F.lit(0), F.size("names") - 1), lambda i: ~F.get("names", i).rlike(r"^$|\*"))
    last = F.coalesce(F.array_max(places), F.lit(-1))
    names = paths.join(trees, ["host", "path"]).select(
        "host", "path", "labels", "bad", F.array_join("names", "/").alias("branch"),
        F.array_join(F.transform("names", lambda name, i: F.when(i == last, "*").otherwise(name)), "/").alias("parent"),
    )

    # Sums are joined back rather than taken in windows, which would bring all paths of a host together.
    own = names.groupBy("host", "branch", "parent").agg(F.sum("labels").alias("own_labels"), F.sum("bad").alias("own_bad"))
    siblings = own.groupBy("host", "parent").agg(F.sum("own_labels").alias("all_labels"), F.sum("own_bad").alias("all_bad"))
    prior = paths.agg((F.sum("bad") / F.nullif(F.sum("labels"), F.lit(0))).alias("prior"))
    merged = _distance("own_labels", "own_bad") <= alike * _error("own_labels")
    bad, labels = (F.when(merged, F.col(f"all_{x}")).otherwise(F.col(f"own_{x}")) for x in ("bad", "labels"))
    record = own.join(siblings, ["host", "parent"]).crossJoin(F.broadcast(prior)).select(
        "host", "branch", F.when(merged, F.col("parent")).otherwise(F.col("branch")).alias("template"),
        ((bad + strength * F.coalesce("prior", F.lit(0.0))) / (labels + strength)).alias("bad_share"),
    )
    return names.join(record, ["host", "branch"]).select("host", "path", "template", "bad_share")


def filter_urls(
    df: DataFrame, labelled: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
    bad: str = "bad", most_bad: float = 0.5,
) -> DataFrame:
    """Judge the url of every row of ``df``: the key, ``host``, ``path``, ``rule``, ``verdict`` and ``template``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits decides.  Where none
    fits, ``block`` means that more than ``most_bad`` of the path template's labels are bad, smoothed as
    in ``path_templates``.  ``labelled`` holds the urls that templates are learnt from: the whole table,
    with a boolean ``bad`` that is null for urls without a label.  A url that is null or has no ``://``
    has an empty host and path and is judged by the template of all such urls.  Repeated rows come out
    as often as they come in.
    """
    templates = path_templates(
        labelled.select(url_host(url).alias("host"), url_path(url).alias("path"), F.col(bad).alias("bad"))
    )
    urls = df.select(F.col(key), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = urls.join(templates, ["host", "path"], "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    by_template = F.when(F.col("bad_share") > most_bad, "block").otherwise("allow")
    return judged.withColumn("rule", rule).select(
        key, "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"), "template"
    )
