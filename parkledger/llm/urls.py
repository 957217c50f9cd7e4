"""URL filter: rules by host and path, and boosted trees for URLs that no rule fits.

The trees see only how a URL is written: its length, depth, digits, entropy and
parameters, and how common its host's suffix is. They learn from the URLs that
the rules have decided.

A URL that no rule fits mostly has a host that was not learnt from, so the trees
are first tried on hosts they have not seen: trees that learnt from the URLs of
some hosts judge those of the others. Only scores from which on they were right
there may block a URL. If there are none, or only one verdict could be tried,
URLs without a rule are allowed.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.runtime import stored

#: Verdict for each host and path; a longer rule beats a shorter one.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Decided URLs that the trees learn from at most, of each verdict.
SAMPLE = 5_000
#: Groups into which hosts are dealt; each is left out of learning once.
FOLDS = 5
#: Of the URLs from a score on, the share that must be blocked rightly for the score to block.
LEAST_PRECISION = 0.9

FEATURES = ["length", "host_length", "host_labels", "hyphens", "depth", "digit_ratio", "entropy", "parameters", "suffix_share", "suffix_digits"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without "://"."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    given = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(given, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(given, parts, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's; null if none fits."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical(urls: DataFrame) -> DataFrame:
    """Add the features of `url`, `host` and `path`, among them statistics of each host suffix over all rows."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(F.filter(counts, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))
    digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    written = urls.withColumns(
        {
            "length": F.length(url),
            "host_length": F.length("host"),
            "host_labels": F.size(F.split("host", r"\.")),
            "hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit(""))),
            "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
            "digit_ratio": digits / size,
            "entropy": entropy,
            "parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")),
            "suffix": F.substring_index("host", ".", -1),
        }
    )
    suffixes = written.groupBy("suffix").agg(F.count("*").alias("urls"), F.avg("digit_ratio").alias("suffix_digits"))
    total = suffixes.agg(F.sum("urls")).first()[0] or 1
    return written.join(suffixes, "suffix").withColumn("suffix_share", F.col("urls") / total).drop("urls")


def fitted_trees(labelled: DataFrame) -> PipelineModel | None:
    """Trees that tell blocked URLs (label 1) from allowed ones (0); None unless there are both."""
    present = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(present) < 2:
        return None
    # Both verdicts weigh the same, however many URLs the rules gave each.
    weight = F.when(F.col("label") == 1.0, 1 / present[1.0]).otherwise(1 / present[0.0]) * sum(present.values())
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=3, weightCol="weight")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(labelled.withColumn("weight", weight))


def scored(model: PipelineModel, urls: DataFrame) -> DataFrame:
    """Add `block_score`, the trees' chance that a URL should be blocked."""
    return model.transform(urls).withColumn("block_score", F.get(vector_to_array("probability"), F.lit(1)))


def scores_on_unseen_hosts(labelled: DataFrame) -> list[tuple[float, float, float]]:
    """(score, label, weight) of each URL to learn from, judged by trees that have seen no URL of its host; all rules weigh the same."""
    fold_of, judged = F.pmod(F.xxhash64("host"), F.lit(FOLDS)), []
    for fold in range(FOLDS):
        model = fitted_trees(labelled.filter(fold_of != fold))
        if model is not None:
            judged += scored(model, labelled.filter(fold_of == fold)).select("rule", "block_score", "label").collect()
    sizes = Counter(r.rule for r in judged)
    return [(r.block_score, r.label, 1 / sizes[r.rule]) for r in judged]


def blocking_score(judged: list[tuple[float, float, float]]) -> float | None:
    """The least score from which on enough of the URLs are to be blocked; None if there is none, or if all URLs are alike."""
    if len({label for _, label, _ in judged}) < 2:
        return None
    least, blocked, total = None, 0.0, 0.0
    for score, group in groupby(sorted(judged, reverse=True), key=lambda j: j[0]):
        for _, label, weight in group:
            blocked, total = blocked + label * weight, total + weight
        if blocked >= LEAST_PRECISION * total:
            least = score
    return least


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES, sample: int = SAMPLE) -> DataFrame:
    """Judge each page's URL: page_id, host, path, rule, verdict, and block_score, the trees' chance that it should be blocked.

    The verdict is the fitting rule's. Without one, a URL is blocked if its
    score is one that blocked rightly on unseen hosts, else allowed. The score
    is 0 if the rules have not decided URLs of both verdicts. A null URL has an
    empty host and path, repeated rows are judged alike, and an empty table
    gives an empty result.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    urls = stored(lexical(urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))), "url-features")
    ruled = urls.withColumn("ruled", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))
    learnt = [ruled.filter(F.col("ruled") == v).orderBy(F.xxhash64("url"), "page_id").limit(sample) for v in ("allow", "block")]
    labelled = learnt[0].unionByName(learnt[1]).withColumn("label", (F.col("ruled") == "block").cast("double"))
    labelled = stored(labelled.select("rule", "host", "label", *FEATURES), "labelled-urls")
    model = fitted_trees(labelled)
    least = blocking_score(scores_on_unseen_hosts(labelled)) if model else None
    judged = scored(model, ruled) if model else ruled.withColumn("block_score", F.lit(0.0))
    guess = F.when(F.col("block_score") >= F.lit(least), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return judged_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))
