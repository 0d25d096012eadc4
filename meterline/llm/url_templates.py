"""URL filtering by rules and by what a site's path templates are known for.

Pages that a rule decides are the labelled examples. Per host, paths form a
tree of segments: segments that vary become wildcards, branches with enough
labels to show that they are alike share their counts, and a template is
rejected when its smoothed share of blocked examples is high. A template without
examples is never rejected for what the rest of its host is known for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.storage import stored

# Segments below this depth of the tree are one last wildcard.
DEEPEST_SEGMENT = 8
# A node with this many children, mostly seen once or twice, is variable.
VARIABLE_CHILDREN = 10
VARIABLE_SHARE = 0.5
# Examples that the parent's share of blocked pages counts as.
SMOOTHING = 2.0
REJECTED_SHARE = 0.9
# Deviation, in standard errors, from which a branch keeps its own counts.
SIGNIFICANT = 1.96
# Examples that a branch and its siblings each need for that comparison.
COMPARABLE = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, place: str) -> Rule:
        host, slash, path = place.partition("/")
        return cls(verdict, host, slash + path)

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


SITE_RULES = (
    Rule.parse("allow", "com/"),
    Rule.parse("block", "example.com/en/"),
    Rule.parse("allow", "www.example.com/en/"),
    Rule.parse("block", "net/es/"),
    Rule.parse("block", "net/fr/"),
)


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """(page_id, host, path) of every url; both empty without ``://``."""
    at = F.instr(url_col, "://")
    rest = F.when(at > 0, F.expr(f"substring({url_col}, instr({url_col}, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return pages.select(
        "page_id", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def _by_longest(rules: tuple[Rule, ...], value) -> Column:
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        chosen = F.when(rule.fits(), value(rule)).otherwise(chosen)
    return chosen


def _segments() -> Column:
    """Path segments with numbers and long hexadecimal names generalised."""
    plain = F.regexp_replace(F.regexp_replace("path", r"[0-9a-fA-F-]{16,}", "{id}"), r"[0-9]+", "{n}")
    every = F.split(plain, "/")
    return F.when(F.size(every) > DEEPEST_SEGMENT,
                  F.concat(F.slice(every, 1, DEEPEST_SEGMENT), F.array(F.lit("**")))).otherwise(every)


def _generalise(paths: DataFrame) -> DataFrame:
    """Add each shape's template: variable segments become wildcards, from the
    root down."""
    paths = paths.withColumn("template", F.col("shape"))
    depth = paths.agg(F.max(F.size("template"))).first()[0] or 0
    for level in range(1, depth + 1):
        child = F.try_element_at("template", F.lit(level))
        parent = F.slice("template", 1, level - 1)
        nodes = paths.withColumn("parent", parent).withColumn("child", child)
        variable = (nodes.where("child is not null").groupBy("host", "parent", "child").agg(F.sum("pages").alias("pages"))
                    .groupBy("host", "parent").agg(F.count("*").alias("children"), F.sum("pages").alias("pages"))
                    .where((F.col("children") >= VARIABLE_CHILDREN)
                           & (F.col("children") >= VARIABLE_SHARE * F.col("pages")))
                    .select("host", "parent", F.lit(True).alias("variable")))
        wild = F.concat(F.col("parent"), F.array(F.lit("*")), F.slice("template", level + 1, DEEPEST_SEGMENT + 1))
        paths = stored(nodes.join(variable, ["host", "parent"], "left").withColumn(
            "template", F.when(F.col("variable") & F.col("child").isNotNull(), wild).otherwise(F.col("template")))
            .drop("parent", "child", "variable"), "url-paths")
    return paths


def _rejected(paths: DataFrame) -> DataFrame:
    """Templates whose labelled examples are mostly blocked."""
    counts = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    templates = paths.groupBy("host", "template").agg(*counts)
    # A host without examples is undecided at most, however bad the others are.
    everywhere = templates.agg(*counts).select(
        F.least(F.coalesce("blocked", F.lit(0)) / F.greatest("labelled", F.lit(1)), F.lit(0.5)).alias("overall"))
    hosts = templates.groupBy("host").agg(*counts).crossJoin(F.broadcast(everywhere)).select(
        "host", F.expr(f"(blocked + {SMOOTHING} * overall) / (labelled + {SMOOTHING})").alias("of_host"))
    # Branches that differ in one segment only, such as /de/{n} and /fr/{n}.
    rest = F.slice("template", 3, DEEPEST_SEGMENT + 1)
    siblings = templates.withColumn("rest", rest).groupBy("host", "rest").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    judged = templates.withColumn("rest", rest).join(siblings, ["host", "rest"]).join(hosts, "host")
    others = F.col("all_labelled") - F.col("labelled")
    pooled = F.expr("all_blocked / greatest(all_labelled, 1)")
    apart = F.abs(F.expr("blocked / greatest(labelled, 1)")
                  - (F.col("all_blocked") - F.col("blocked")) / F.greatest(others, F.lit(1)))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest("labelled", F.lit(1)) + 1 / F.greatest(others, F.lit(1))))
    alike = (F.least("labelled", others) >= COMPARABLE) & (apart <= SIGNIFICANT * error)
    blocked = F.when(alike, F.col("all_blocked")).otherwise(F.col("blocked"))
    labelled = F.when(alike, F.col("all_labelled")).otherwise(F.col("labelled"))
    share = (blocked + SMOOTHING * F.col("of_host")) / (labelled + SMOOTHING)
    return judged.where((F.col("labelled") > 0) & (share >= REJECTED_SHARE)).select("host", "template", F.lit(True).alias("rejected"))


def judge(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Allow or block every page by its url.

    The longest fitting rule decides; other pages are blocked if their path
    template is rejected. Returns one row per row of ``pages``: (page_id, host,
    path, rule, verdict). A url that is null or has no ``://`` has an empty host
    and path, which no rule fits. Other columns are not read.
    """
    found = with_host_and_path(pages).select(
        "*", _by_longest(rules, lambda r: F.lit(r.host + r.path)).alias("rule"),
        _by_longest(rules, lambda r: F.lit(r.verdict)).alias("ruled"))
    found = found.withColumn("shape", _segments())
    paths = found.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("ruled").alias("labelled"),
        F.count_if(F.col("ruled") == "block").alias("blocked"))
    paths = _generalise(stored(paths, "url-paths"))
    rejected = paths.join(_rejected(paths), ["host", "template"]).select("host", "shape", "rejected")
    return found.join(rejected, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the urls of ``pages`` by the site rules and templates."""
    return judge(spark.read.parquet(f"{root}/pages.parquet"), SITE_RULES)
