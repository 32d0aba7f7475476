"""URL filtering by rules and, where no rule fits, by path templates.

Each host's paths form a tree. Segments that vary, like numbers or rare names, become wildcards, and
branches that the labelled URLs can't tell apart are merged. A template is rejected when the smoothed
share of rejected URLs among its labelled ones is high. Only counts per path are shuffled, never a host's
URLs as a group.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phototags.llm.shared import durable, salt_of

#: Segments that a template tells apart; the rest of a longer path is one wildcard.
DEPTH = 4
#: A segment stands for itself if at least this share of its branch's URLs has it.
LEAST_SHARE = 0.02
#: Standard errors between the rejected shares of two branches that stay apart.
APART = 3.0
#: Labelled URLs that every template is given in advance: rejected, and in all.
PRIOR_REJECTED, PRIOR = 1.0, 4.0
SALTS = 32

Rule = tuple[str, str]  # verdict, host/path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower-case) and path of a URL; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit("")) for group in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    A rule fits its host and all subdomains if the URL's path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for of_rule, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):  # the longest is asked first
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(of_rule)).otherwise(verdict)
    return rule, verdict


def path_segments(path: Column) -> Column:
    """The path's segments, those with figures or over 40 characters as ``*``, and what lies deeper than ``DEPTH`` as ``**``."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    plain = F.transform(F.slice(parts, 1, DEPTH), lambda s: F.when(s.rlike("[0-9]") | (F.char_length(s) > 40), "*").otherwise(s))
    return F.when(F.size(parts) > DEPTH, F.array_append(plain, F.lit("**"))).otherwise(plain)


def template_tree(paths: DataFrame) -> DataFrame:
    """Give each row of ``host, segments, n, labelled, rejected`` its ``template``, level by level."""
    rows = durable(paths.withColumn("template", F.lit("")))
    branch = ["host", "template"]
    sums = [F.sum(column).alias(column) for column in ("n", "labelled", "rejected")]
    for level in range(DEPTH + 1):
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        children = rows.where("segment is not null").groupBy(*branch, "segment").agg(*sums)
        whole = rows.groupBy(branch).agg(F.sum("n").alias("of_branch"))
        # At most 1 / LEAST_SHARE children of a branch are left here, so its window is small.
        lasting = children.join(whole, branch).where(
            (F.col("n") >= LEAST_SHARE * F.col("of_branch")) & ~F.col("segment").isin("*", "**"))
        share = F.col("rejected") / F.col("labelled")
        in_order = Window.partitionBy(*branch, F.col("labelled") > 0).orderBy("share", "segment")
        pooled = (F.col("rejected") + F.lag("rejected").over(in_order)) / (F.col("labelled") + F.lag("labelled").over(in_order))
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / F.lag("labelled").over(in_order)))
        merged = (
            lasting.withColumn("share", F.when(F.col("labelled") > 0, share))
            .withColumn("new", F.coalesce((F.col("share") - F.lag("share").over(in_order) > APART * error).cast("int"), F.lit(0)))
            .withColumn("team", F.sum("new").over(in_order))
            .groupBy(*branch, (F.col("labelled") > 0).alias("known"), "team").agg(F.sort_array(F.collect_set("segment")).alias("names"))
            .select(*branch, F.explode("names").alias("segment"), F.array_join("names", "|").alias("name"))
        )
        step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("name", F.lit("*"))))
        rows = durable(rows.join(merged, [*branch, "segment"], "left").select(
            "host", "segments", "n", "labelled", "rejected", F.concat("template", step).alias("template")))
    return rows


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL: ``page_id, host, path, rule, verdict, template, purity``.

    The longest fitting rule decides. The URLs that rules decide are also the labelled ones, from which
    the templates' shares of rejected URLs (``purity``, smoothed) are taken; a URL without a rule is
    blocked if its template's share is a half or more. Null URLs and those without ``://`` have an empty
    host and path. Repeated rows are judged each; an empty table gives an empty result; other columns are
    ignored.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    urls = urls.select("*", rule.alias("rule"), verdict.alias("by_rule"), path_segments(F.col("path")).alias("segments"), salt_of("page_id", SALTS).alias("salt"))
    counted = urls.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count("by_rule").alias("labelled"), F.count(F.when(F.col("by_rule") == "block", 1)).alias("rejected"))
    tree = template_tree(counted)
    purity = (F.sum("rejected") + PRIOR_REJECTED) / (F.sum("labelled") + PRIOR)
    judged = tree.join(tree.groupBy("host", "template").agg(purity.alias("purity")), ["host", "template"]).select(
        "host", "segments", "template", "purity", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return urls.join(judged, ["host", "segments", "salt"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", F.when(F.col("purity") >= 0.5, "block").otherwise("allow")).alias("verdict"), "template", "purity")
