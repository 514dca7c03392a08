"""URL filtering by host rules, with boosted trees for the urls that no rule decides.

The trees see lexical features only: lengths, path depth, digit ratio,
character entropy, parameter counts, and how often urls of the same host
suffix were blocked among the labelled ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
FOLDS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def apply_rules(pages: DataFrame, rules: list[Rule], keep: list[str], url_col: str = "url") -> DataFrame:
    """The ``keep`` columns with ``url, host, path, rule, verdict``; the longest fitting rule wins, else both are null."""
    rows = pages.select(*keep, F.coalesce(url_col, F.lit("")).alias("url"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.text).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return rows.select("*", rule.alias("rule"), verdict.alias("verdict"))


def host_suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def lexical_features(url: Column, host: Column, path: Column) -> Column:
    """Lengths, depth, digit ratio, entropy and parameter counts of a url as ``array<double>``."""
    size = F.greatest(F.length(url), F.lit(1))
    characters = [F.length(url) - F.length(F.replace(F.lower(url), F.lit(c), F.lit("")))
                  for c in _LOWER + "0123456789/.-_:?=&%#"]
    shares = F.filter(F.transform(F.array(*characters), lambda n: n / size), lambda p: p > 0)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))
    return F.array(
        F.length(url).cast("double"), F.length(host).cast("double"), F.length(path).cast("double"),
        F.regexp_count(path, F.lit("/[^/]")).cast("double"), F.regexp_count(url, F.lit("[0-9]")) / size, entropy,
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"), F.regexp_count(host, F.lit(r"\.")).cast("double"),
        F.regexp_count(host, F.lit("-")).cast("double"), F.contains(url, F.lit("#")).cast("double"))


def judge_urls(pages: DataFrame, rules: list[Rule], keep: list[str], url_col: str = "url", trees: int = 12,
               depth: int = 4, training_rows: int = 20_000) -> DataFrame:
    """The ``keep`` columns with ``host, path, rule, verdict``, where every row has a verdict.

    The trees learn from at most ``training_rows`` urls that a rule decides,
    chosen by their hash, and judge the others.  When the rules leave fewer
    than two verdicts to learn from, undecided urls get the one that was
    seen, or ``allow``.  A null url has an empty host and path.
    """
    ruled = apply_rules(pages, rules, keep, url_col)
    labelled = ruled.where("verdict is not null").withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    suffix = host_suffix(F.col("host"))
    fold = F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int")
    folds = labelled.groupBy(suffix.alias("suffix"), fold.alias("fold")).agg(F.sum("label").alias("bad"), F.count("*").alias("all"))
    seen_suffixes = folds.groupBy("suffix").agg(
        F.sum("bad").alias("bad"), F.sum("all").alias("all"),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("bad", "all")))).alias("by_fold"))

    def featured(rows: DataFrame, learning: bool) -> DataFrame:
        """Features of the rows; one to learn from does not count its own fold, so never its own label."""
        known = rows.join(seen_suffixes, suffix == F.col("suffix"), "left")
        own = F.col("by_fold")[fold] if learning else F.lit(None).cast("struct<bad: double, all: bigint>")
        bad, seen = (F.coalesce(F.col(name), F.lit(0)) - F.coalesce(own[name], F.lit(0)) for name in ("bad", "all"))
        # Two good and two bad sightings are added, so that a rare suffix stays near one half.
        return known.withColumn("features", array_to_vector(F.concat(
            lexical_features(F.col("url"), F.col("host"), F.col("path")), F.array((bad + 2) / (seen + 4), F.log1p(seen)))))

    sample = labelled.select("url", "host", "path", "label").orderBy(F.xxhash64("url"), "url").limit(training_rows)
    training = featured(sample, True).select("features", "label").coalesce(4).cache()
    seen = [r["label"] for r in training.select("label").distinct().collect()]
    columns = [*keep, "host", "path", "rule"]
    if len(seen) < 2:
        training.unpersist()
        return ruled.select(*columns, F.coalesce("verdict", F.lit(BLOCK if seen == [1.0] else ALLOW)).alias("verdict"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=5).fit(training)
    training.unpersist()
    blocked = vector_to_array("probability")[1] >= 0.5
    return model.transform(featured(ruled, False)).select(
        *columns, F.coalesce("verdict", F.when(blocked, BLOCK).otherwise(ALLOW)).alias("verdict"))
