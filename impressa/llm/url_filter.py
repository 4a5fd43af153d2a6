"""URL verdicts: host and path rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path. It is fitted on a small labelled table of URLs with Spark ML and
applied as one SQL expression, so scoring is a scan without any shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words that hosts of gambling, pill shops, adult pages, link farms, ad trackers,
#: scams and pirated software are built from.
JUNK_WORDS = """
casino poker slots jackpot roulette blackjack betting bets gambling bingo viagra cialis pills meds pharmacy steroids
xanax porn sex xxx adult nude cams escorts webcams milf spam backlinks linkfarm farmlinks clicks clicktrack tracker
tracking adserver ads popads popunder banners payday loans cashadvance lottery sweepstakes prizes giveaway replica
warez crack cracked keygen torrent torrents nulled serials
""".split()

#: Words of ordinary hosts, some of which hold the letters of a junk word.
PLAIN_WORDS = """
essex sussex middlesex alphabet betty better between pillar pillow pillars media medal comedy roads loads beads heads
leads adsorption adulthood spinach track tracks racing cracker trackside loaned sexton cameras camp bangor
news weather garden kitchen recipes school college university library museum theatre cinema music radio history science
physics biology nature forest river mountain island harbour village town city council county hospital clinic dental
travel hotel flights train station bus cycling football cricket tennis chess running fitness yoga fashion tailor shoes
books poetry novel stories letters journal herald times daily weekly review opinion forum community family parents
children toys games puzzle craft wool knitting pottery painting photo gallery design studio architecture engineering
software docs manual tutorial code data maps road bridge energy solar water farm bakery bread coffee tea wine cheese
market shop store online best free live club world home my the new first green blue royal golden north south east west
mother brother other weathering thinner nation motion onion reading meeting thread threshold
""".split()


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Text after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased, or ''."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to `?`, `#` or the end, or ''."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as struct(rule, verdict), or NULL."""
    by_length = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    return F.coalesce(*[
        F.when(F.concat(F.lit("."), host).endswith(f".{r.host}") & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in by_length], F.lit(None).cast("struct<rule:string,verdict:string>"))


def ngram_buckets(host: Column, path: Column, sizes: Sequence[int], buckets: int) -> Column:
    """Hashed character n-grams of host and path, as an array of bucket numbers.

    Host and path grams are hashed apart. Digits count as one character class
    (`0`), so page numbers carry no weight of their own.
    """
    def grams(text: Column, part: str, n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.pmod(
            F.xxhash64(F.lit(part), text.substr(i, F.lit(n))), F.lit(buckets)).cast("int"))

    marked = {"host": F.concat(F.lit("."), host, F.lit("/")), "path": path}
    return F.concat(*[grams(F.regexp_replace(text, "[0-9]+", "0"), part, n)
                      for part, text in marked.items() for n in sizes])


def labelled_urls(spark: SparkSession, per_word: int = 8) -> DataFrame:
    """A small table of made-up URLs: url, blocked (1 or 0).

    Every word stands in `per_word` hosts, next to ordinary words in most, and
    junk words in some paths. So ordinary words appear on both sides, and what
    is left to tell them apart are the letters of the junk words.
    """
    hosts = ("{0}-{1}", "{1}-{0}", "{0}{1}", "{1}{0}", "www.{0}", "{1}.{0}-{2}", "{0}", "{2}.{1}{0}")
    paths = ("", "/{2}", "/en/{2}/12", "/{2}.html")
    rows = []
    for blocked, words in ((1, JUNK_WORDS), (0, PLAIN_WORDS)):
        for i, word in enumerate(words):
            for k in range(per_word):
                others = [PLAIN_WORDS[(i * per_word + k * step + step) % len(PLAIN_WORDS)] for step in (7, 31)]
                url = f"https://{hosts[k % len(hosts)]}.example{paths[(i + k) % len(paths)]}"
                rows.append((url.format(word, *others), blocked))
    return spark.createDataFrame(rows, "url string, blocked int")


class UrlClassifier(NamedTuple):
    """Weights of the hashed n-grams; `buckets` weights and a bias, whatever the corpus size."""

    weights: list[float]
    bias: float
    sizes: tuple[int, ...]

    def probability(self, grams: Column) -> Column:
        """Probability that a URL should be blocked, from its `ngram_buckets`."""
        table = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast("array<double>")
        total = F.aggregate(grams, F.lit(0.0), lambda acc, b: acc + F.get(table, b))
        return 1 / (1 + F.exp(-(total + F.lit(self.bias))))


def fit_url_classifier(labelled: DataFrame, sizes: tuple[int, ...] = (3, 4, 5),
                       buckets: int = 4096, penalty: float = 0.0005) -> UrlClassifier:
    """Fit on a small table (url, blocked); rows without url or label are left out.

    A few empty URLs labelled as allowed join the rows, so that a URL without
    any telling n-gram is let through.
    """
    empty = labelled.sparkSession.range(20).select(F.lit("").alias("url"), F.lit(0).alias("blocked"))
    found = ngram_buckets(url_host(F.col("url")), url_path(F.col("url")), sizes, buckets)
    # The table is small, so its counts pass through the Spark driver.
    rows = (labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", "blocked")
            .union(empty).select(found.alias("grams"), F.col("blocked").cast("double").alias("label")).collect())
    rows = labelled.sparkSession.createDataFrame(
        [(Vectors.sparse(buckets, dict(Counter(r["grams"]))), r["label"]) for r in rows], ["features", "label"])
    model = LogisticRegression(regParam=penalty, maxIter=100, standardization=False).fit(rows)
    return UrlClassifier([float(w) for w in model.coefficients], float(model.intercept), sizes)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], classifier: UrlClassifier,
               threshold: float = 0.5) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, score.

    The longest rule that fits decides; where none does, a URL is blocked if
    the classifier's probability reaches `threshold`. A NULL url, or one
    without `://`, has an empty host and path. Other columns are ignored and
    repeated rows stay.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    grams = ngram_buckets(F.col("host"), F.col("path"), classifier.sizes, len(classifier.weights))
    scored = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("_found"),
                          classifier.probability(grams).alias("score"))
    by_model = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("_found.rule").alias("rule"),
                         F.coalesce(F.col("_found.verdict"), by_model).alias("verdict"), "score")
