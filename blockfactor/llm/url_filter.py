"""URL filter: written rules first, mined rules for the rest.

FP-growth mines sets of URL tokens that often occur among labelled pages, and
association rules from them to the label "unwanted".  Tokens that occur on the
same labelled pages are mined as one, so a url template with many fixed parts
makes one itemset and not one for each choice of its parts.  A rule stays if

* at least ``min_pages`` labelled pages and ``min_support`` of them all back it,
* its confidence reaches ``min_confidence`` and lies so far above the share of
  unwanted pages that chance would hardly explain it, and
* no shorter rule with no less confidence covers it.

An inverted index holds each rule under its rarest token, so a page meets only
rules that share this token with it.

Defined results: a null url, or one without ``://``, has an empty host and path
and no tokens, and is allowed; repeated pages are judged one by one; with
fewer than ``min_pages`` unwanted pages no rules are mined; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockfactor.llm.scratch import Scratch

UNWANTED = "label=unwanted"


def host_of(url):
    return F.translate(
        F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def path_of(url):
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url):
    """Scheme, host endings, words of the path and query names, each marked
    with the part it is from.  Numbers are left out, as they name single pages."""
    labels = F.split(host_of(url), r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.concat(F.lit("host="), F.array_join(F.slice(labels, k, F.size(labels)), ".")),
    )
    path = F.transform(F.split(path_of(url), r"[/.]"), lambda x: F.concat(F.lit("path="), x))
    query = F.transform(
        F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("query="), x)
    )
    tokens = F.concat(F.array(F.concat(F.lit("scheme="), F.regexp_extract(url, r"^(\w*)://", 1))), endings, path, query)
    full = F.filter(tokens, lambda x: ~x.rlike(r"=(\d*)$"))
    return F.when(F.instr(url, "://") > 0, F.array_distinct(full)).otherwise(F.array().cast("array<string>"))


def merge_tokens(pages: DataFrame) -> DataFrame:
    """(token, tokens): all tokens that occur on the same pages as ``token``, the
    first of them, from pages (row, tokens).

    The number of pages and two sums of hashes of their rows tell sets of pages apart.
    """

    def total(seed):
        return F.sum(F.xxhash64("row", F.lit(seed)).cast("decimal(38,0)"))

    places = pages.select("row", F.explode("tokens").alias("token")).groupBy("token")
    same = places.agg(F.count(F.lit(1)).alias("n"), total(1).alias("a"), total(2).alias("b")).groupBy("n", "a", "b")
    return same.agg(F.array_sort(F.collect_list("token")).alias("tokens")).select(F.col("tokens")[0].alias("token"), "tokens")


def surpasses(confidence, n, base: float, deviations: float = 4.0):
    """Whether a share found on ``n`` pages lies above ``base`` by so many
    standard deviations of a share that chance alone would give."""
    return confidence - F.lit(base) > deviations * F.sqrt(F.lit(base * (1 - base)) / n)


def mine_rules(
    labelled: DataFrame, min_support: float, min_confidence: float, scratch: Scratch, min_pages: int = 20
) -> DataFrame:
    """(tokens array<string>, confidence, support) from (url, unwanted boolean).

    ``support`` is the share of labelled pages that have the tokens and are unwanted.
    """
    pages = scratch.write(
        labelled.where("url is not null and unwanted is not null").select(
            F.monotonically_increasing_id().alias("row"), url_tokens(F.col("url")).alias("tokens"), "unwanted"
        ),
        "labelled",
    )
    counts = pages.agg(F.count(F.lit(1)).alias("n"), F.count_if("unwanted").alias("unwanted")).first()
    if counts["unwanted"] < min_pages:
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, confidence double, support double")
    merged = scratch.write(merge_tokens(pages), "merged")
    baskets = scratch.write(
        pages.select("row", "unwanted", F.explode("tokens").alias("token"))
        .join(merged.select("token"), "token")
        .groupBy("row", "unwanted")
        .agg(F.collect_list("token").alias("tokens"))
        .select(F.when(F.col("unwanted"), F.array_append("tokens", F.lit(UNWANTED))).otherwise(F.col("tokens")).alias("items")),
        "baskets",
    )
    # Pages without tokens are in no basket, so shares are taken of the baskets here.
    n_baskets = baskets.count()
    least = max(min_support * counts["n"], min_pages)
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least / max(n_baskets, 1)), minConfidence=min_confidence).fit(baskets)
    backing = F.col("support") * n_baskets
    rules = scratch.write(
        model.associationRules.where(F.array_contains("consequent", UNWANTED))
        .where(surpasses(F.col("confidence"), backing / F.col("confidence"), counts["unwanted"] / counts["n"]))
        .select(F.array_sort("antecedent").alias("tokens"), "confidence", (backing / counts["n"]).alias("support")),
        "rules",
    )
    # A rule is idle if all tokens of a shorter rule are in it and that rule is as
    # sure.  The shorter rule's first token then is in it too.
    shorter = rules.select(F.col("tokens").alias("fewer"), F.col("confidence").alias("surer"), F.col("tokens")[0].alias("token"))
    idle = (
        rules.withColumn("token", F.explode("tokens"))
        .join(shorter, "token")
        .where((F.size("fewer") < F.size("tokens")) & (F.col("surer") >= F.col("confidence")))
        .where(F.size(F.array_except("fewer", "tokens")) == 0)
        .select("tokens")
        .distinct()
    )
    return (
        rules.join(idle, "tokens", "left_anti")
        .select("confidence", "support", F.col("tokens").alias("rule"), F.explode("tokens").alias("token"))
        .join(merged, "token")
        .groupBy("rule", "confidence", "support")
        .agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("tokens"))
        .select("tokens", "confidence", "support")
    )


def written_rule(host, path, rules: Sequence[tuple[str, str]]):
    """The longest of the (verdict, "host/path") rules that fits, as a struct.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  ``rules`` is a list kept by hand and is part of the query plan.
    """
    fits = []
    for verdict, rule in rules:
        of, slash, start = rule.partition("/")
        inside = (host == of) | host.endswith("." + of)
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(inside & path.startswith(slash + start), found))
    return F.array_max(F.array(*fits))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.6,
    id_col="page_id",
    url_col="url",
    min_pages: int = 20,
) -> DataFrame:
    """One row per page: (id, host, path, rule, verdict, mined_confidence).

    ``verdict`` is that of the written rule, else "block" if a mined rule
    matches, else "allow".
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    mined = scratch.write(mine_rules(labelled, min_support, min_confidence, scratch, min_pages), "mined")
    judged = scratch.write(
        pages.select(
            F.monotonically_increasing_id().alias("row"), pages[id_col].alias("id"), pages[url_col].alias("url")
        ).select("row", "id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), url_tokens(F.col("url")).alias("tokens")),
        "pages",
    ).withColumn("found", written_rule(F.col("host"), F.col("path"), rules))
    open_pages = judged.where("found is null").select("row", "tokens")

    common = open_pages.select(F.explode("tokens").alias("token")).groupBy("token").count()
    rarest = Window.partitionBy("rule").orderBy(F.coalesce("count", F.lit(0)), "token")
    index = scratch.write(
        mined.select(F.col("tokens").alias("rule"), "confidence", F.explode("tokens").alias("token"))
        .join(common, "token", "left")
        .withColumn("place", F.row_number().over(rarest))
        .where("place = 1")
        .select("token", "rule", "confidence"),
        "index",
    )
    matched = (
        open_pages.withColumn("token", F.explode("tokens"))
        .join(index, "token")
        .where(F.size(F.array_except("rule", "tokens")) == 0)
        .groupBy("row")
        .agg(F.max("confidence").alias("mined_confidence"))
    )
    return judged.join(matched, "row", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", F.when(F.col("mined_confidence").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
        "mined_confidence",
    )
