"""Judging web addresses before anything is downloaded or read.

Curated rules decide first.  Addresses that no rule fits are judged by
gradient-boosted trees on lexical features: length, depth, digit ratio,
entropy, number of parameters and how often addresses with the same suffix are
blocked.  The trees learn from addresses that are already labelled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shared import ascii_lower
from adpulse.session import stored

# Host and path of a rule, and its verdict.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "hyphens", "host_parts", "suffix_blocked", "section_blocked"]


def url_parts(url: Column) -> dict[str, Column]:
    """Lower-cased host and path; both empty for a null or an address without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return {"host": ascii_lower(host), "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)}


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with the rule's."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | host.endswith(f".{rule_host}")
        fits.append(F.when(on_host & path.startswith(slash + rule_path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.length(text)
    share = lambda c: (length - F.length(F.replace(text, c))) / length
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total - F.when(
        c == "", 0.0).otherwise(share(c) * F.log2(F.greatest(share(c), F.lit(1e-12)))))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that need nothing but the address, and its suffix and first path section."""
    url, path = F.coalesce("url", F.lit("")), F.col("path")
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")).cast("double"),
        "digits": F.coalesce(F.regexp_count(url, F.lit("[0-9]")) / F.nullif(F.length(url), F.lit(0)), F.lit(0.0)),
        "entropy": F.coalesce(_entropy(url), F.lit(0.0)),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double"),
        "hyphens": F.regexp_count(F.col("host"), F.lit("-")).cast("double"),
        "host_parts": F.size(F.split("host", r"\.")).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
        "section": F.regexp_extract(path, r"^/([^/]*)/", 1),
    })


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: Mapping[str, str] = RULES,
               sample: int = 20_000, known: int = 1_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``urls``.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1; null rows are ignored).
    The trees are fitted on about ``sample`` different addresses, chosen by a
    hash; repeated rows count once.  Suffixes and first path sections enter as their share of
    blocked addresses, for the ``known`` most frequent of each; rarer ones get
    the overall share.  Without both labels present, every address gets the
    label that is (allow if there is none).  A null address is judged as an
    empty one.  Columns of the added names that ``urls`` has are replaced.
    """
    spark = urls.sparkSession
    parts = lambda df: df.withColumns(url_parts(F.col("url")))
    labelled = labelled.where("blocked IS NOT NULL").select("url", F.col("blocked").cast("double").alias("blocked"))
    total = labelled.agg(F.count("*").alias("rows"), F.approx_count_distinct(F.xxhash64("url")).alias("urls"), F.avg("blocked").alias("share")).first()
    added = ["host", "path", "rule", "verdict"]
    page = F.struct(*[c for c in urls.columns if c not in added]).alias("page")
    judged = parts(urls.select(page, "url")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()])
    if not total["rows"] or total["share"] in (0.0, 1.0):
        return judged.withColumn("verdict", F.coalesce(ruled, F.lit("block" if total["share"] else "allow"))).select("page.*", *added)

    keep = F.pmod(F.xxhash64("url"), F.lit(2**31)) < int(2**31 * min(1.0, sample / total["urls"]))
    training = stored(lexical_features(parts(labelled.where(keep).distinct())), "url-features")

    def shares(column: str) -> DataFrame:
        counts = training.groupBy(column).agg(F.count("*").alias("n"), F.sum("blocked").alias("bad"))
        smoothed = (F.col("bad") + 5 * total["share"]) / (F.col("n") + 5)
        return F.broadcast(stored(counts.orderBy(F.desc("n"), column).limit(known).select(
            F.col(column).alias(f"known_{column}"), smoothed.alias(f"{column}_blocked")), "url-shares"))

    suffixes, sections = shares("suffix"), shares("section")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def described(df: DataFrame) -> DataFrame:
        df = df.join(suffixes, df["suffix"] == suffixes["known_suffix"], "left").join(
            sections, df["section"] == sections["known_section"], "left")
        return assembler.transform(df.fillna(total["share"], ["suffix_blocked", "section_blocked"]))

    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=7).fit(described(training).select("features", "blocked"))
    scored = trees.transform(described(lexical_features(judged)))
    guess = F.when(vector_to_array("probability")[1] > 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.withColumn("verdict", F.coalesce(ruled, guess)).select("page.*", *added)


def labels_from_rules(urls: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Addresses that the rules decide, as training labels for the rest."""
    parts = url_parts(F.col("url"))
    rule = matching_rule(parts["host"], parts["path"], rules)
    blocked = [r for r, verdict in rules.items() if verdict == "block"]
    return urls.select("url", rule.alias("rule")).where("rule IS NOT NULL").select("url", F.col("rule").isin(blocked).cast("int").alias("blocked"))


def judged_pages(pages: DataFrame) -> DataFrame:
    """A verdict for the address of every page, learnt from those that a rule decides."""
    urls = pages.select("page_id", "url")
    return judge_urls(urls, labels_from_rules(urls)).select("page_id", "host", "path", "rule", "verdict")
