"""URL filter: explicit rules, and a tree of path templates learned from the
URLs that the rules judge.

Paths of a host that differ only in variable segments (numbers, or the many
rare children of one folder) share a template. Templates form a tree. It grows
wherever URLs with different labels still lie together. Each template's share of
blocked URLs is smoothed towards that of the template above it, and a branch
whose share isn't clearly different is merged with its parent. URLs without a
rule are blocked if their template is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.licenses import LOWER, UPPER
from tripstar.llm.tables import stored
from tripstar.operators.joins import broadcast_if_bounded

RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the path, query, fragment or end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits; null without one.

    A rule fits its host and every subdomain if the path starts with the
    rule's. All rules become one expression: lists of up to some hundreds.
    """
    fits = []
    for verdict, rule_host, rule_path in sorted(rules, key=lambda rule: -len(rule[1] + rule[2])):
        inside = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(inside & path.startswith(rule_path), F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def _shape(path: Column) -> Column:
    """The path's segments with every number replaced by ``#``."""
    return F.filter(F.split(F.regexp_replace(path, r"\d+", "#"), "/"), lambda s: s != "")


def _children(rows: DataFrame, max_children: int, rare: float) -> DataFrame:
    """``rows`` one segment further down, with ``*`` for those of a folder with
    more than ``max_children`` children that have under the ``rare`` share of
    its URLs. The top level is the hosts, which stay apart."""
    df = rows.withColumn("child", F.get("tail", F.col("common"))).withColumn("tail", F.slice("tail", F.col("common") + 2, F.greatest(F.size("tail"), F.lit(1))))
    kinds = stored(df.where("size(node) > 0 AND child IS NOT NULL").groupBy("node", "child").agg(F.sum("urls").alias("n")), "children")
    folders = kinds.groupBy("node").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where(F.col("kinds") > max_children)
    variable = kinds.join(folders, "node").where(F.col("n") < rare * F.col("total")).select("node", "child", F.lit("*").alias("any"))
    df = df.join(broadcast_if_bounded(variable), ["node", "child"], "left")
    return df.withColumn("node", F.concat("node", F.array(F.coalesce("any", "child", F.lit("/"))))).drop("any", "child", "common")


def template_purity(shapes: DataFrame, max_children: int = 50, rare: float = 0.01, weight: float = 5.0, apart: float = 2.0) -> DataFrame:
    """``host``, ``shape`` and ``purity``, the smoothed share of blocked URLs of
    its template, for every row of ``shapes``.

    A template counts as ``weight`` URLs of its parent's purity besides its own
    labelled ones. It keeps its own purity only if that lies over ``apart``
    standard errors from the parent's; else the two are merged. A template is
    split while it has both blocked and allowed URLs of different shapes.
    Segments that all of them share are passed in one step, so the number of
    steps follows from the branchings and not from the length of paths.
    """
    overall = shapes.agg(((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).alias("purity")).first()["purity"]
    rows = shapes.withColumn("tail", F.concat(F.array("host"), "shape")).withColumn("node", F.array().cast("array<string>"))
    rows, done = stored(rows.withColumn("purity", F.lit(0.5 if overall is None else overall)), "templates"), None
    while True:
        seen = rows.groupBy("node").agg(F.sum("labelled").alias("all"), F.sum("blocked").alias("bad"), F.min("tail").alias("low"), F.max("tail").alias("high"))
        mixed = seen.where("bad > 0 AND bad < all AND low <> high")
        common = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), False) - 1
        mixed = stored(mixed.select("node", common.cast("int").alias("common")), "mixed")
        closed = rows.join(broadcast_if_bounded(mixed), "node", "left_anti").select("host", "shape", "purity")
        done = closed if done is None else done.unionByName(closed)
        if mixed.isEmpty():
            return done
        rows = stored(_children(rows.join(broadcast_if_bounded(mixed), "node"), max_children, rare), "templates")
        nodes = rows.groupBy("node").agg(F.sum("labelled").alias("all"), F.sum("blocked").alias("bad"), F.first("purity").alias("above"))
        own = (F.col("bad") + weight * F.col("above")) / (F.col("all") + weight)
        error = F.sqrt(F.col("above") * (1 - F.col("above")) / (F.col("all") + weight))
        purity = F.when(F.abs(own - F.col("above")) > apart * error, own).otherwise(F.col("above"))
        rows = stored(rows.drop("purity").join(broadcast_if_bounded(nodes.select("node", purity.alias("purity"))), "node"), "templates")


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, min_purity: float = 0.8, max_children: int = 50, rare: float = 0.01,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``purity`` (null
    where a rule decides) for every row.

    Null URLs and those without ``://`` have an empty host and path and are
    allowed unless other such URLs say otherwise. Repeated rows are judged alike.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    parts = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", _shape(F.col("path")))
    verdict = F.col("found.verdict")
    shapes = parts.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count(verdict).alias("labelled"), F.count(F.when(verdict == "block", 1)).alias("blocked")
    )
    learned = stored(template_purity(stored(shapes, "shapes"), max_children, rare), "learned")
    judged = parts.join(broadcast_if_bounded(learned), ["host", "shape"])
    learned_verdict = F.when(F.col("purity") >= min_purity, "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "found.rule", F.coalesce(verdict, learned_verdict).alias("verdict"),
        F.when(verdict.isNull(), F.col("purity")).alias("purity"),
    )
