"""Quality rules: fixed limits, then robust outliers among documents of one kind.

Documents that pass the fixed limits are compared with those of the same language
and source. Five transformed statistics make a vector. Mean and covariance come
from the half of a group's vectors that lie closest together (minimum
covariance determinant), so that junk cannot shift them, and vectors at a large
Mahalanobis distance are rejected. All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from math import erf, exp, gamma, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.llm.common import WORD, read_table
from carecycle.session import written

WINDOW = 8
#: Statistics of a vector, and the spread below which differences are of no interest. Most groups have next to
#: no symbols; theirs is small enough to tell lists of links from text, and lets a text with a few signs pass.
FEATURES = {"word_length": 0.15, "symbols": 0.03, "capitals": 0.08, "repeats": 0.15, "variety": 0.02}
#: Share of a group's vectors that its mean and covariance rest on.
CORE = 0.5
#: Share of normal vectors that the distance limit would let pass.
PASSING = 0.997
#: A source with fewer documents in a language is judged with that language's other small ones.
SMALLEST_GROUP = 100
ROUNDS = 4
RESULTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_distinct_words", "n_dup_lines", "n_repeat_words",
           "base_failed", "distance", "kept"]


def chi_square_share(limit: float, degrees: int) -> float:
    """Share of a chi-square distribution up to ``limit``."""
    x, odd = limit / 2, degrees % 2 / 2
    return (erf(sqrt(x)) if odd else 1) - exp(-x) * sum(x ** (i + odd) / gamma(i + odd + 1) for i in range(degrees // 2))


def chi_square_limit(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return high


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with counts over its words, signs, lines and repeated windows.

    A null text counts as empty. Repeated windows are found by sorting a text's
    window hashes, so long texts take little more than proportional time.
    """
    size = F.size("_words")
    docs = docs.withColumn("_text", F.coalesce(text, F.lit(""))).drop(text)
    docs = docs.withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    docs = docs.select(
        "*", size.cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        lines.alias("_lines"), F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    docs = docs.select(
        *[c for c in docs.columns if c not in ("_text", "_words", "_lines", "_hashes")],
        F.size(F.array_distinct("_hashes")).cast("long").alias("n_distinct_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_hashes") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_hashes") - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))).otherwise(F.array().cast("array<long>"))
        .alias("_windows"))
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    same = lambda w, i: F.coalesce(F.get("_sorted", i)["hash"] == w["hash"], F.lit(False))
    docs = docs.withColumn("_repeated", F.array_sort(F.transform(
        F.filter("_sorted", lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["at"])))
    covered = F.aggregate(
        F.transform("_repeated", lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0), lambda total, new: total + new)
    return (docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_windows", "_sorted", "_repeated"))


def fails_limits(least_words: int = 20, most_repeated_percent: int = 30) -> Column:
    return ((F.col("n_words") < least_words)
            | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")))


def _vectors(stats: DataFrame) -> DataFrame:
    """Statistics on scales on which ordinary documents spread about evenly."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return stats.withColumns({
        "word_length": F.log(F.greatest(chars / words, F.lit(1.0))),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "variety": F.log(F.greatest("n_distinct_words", F.lit(1))) / F.log(F.greatest(words, F.lit(2)))})


def _cholesky(groups: DataFrame) -> DataFrame:
    """Factors ``l_i_j`` of each group's covariance ``c_i_j``."""
    names = list(FEATURES)
    for j, b in enumerate(names):
        for i, a in enumerate(names[j:], j):
            rest = F.col(f"c_{b}_{a}")
            for k in names[:j]:
                rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            groups = groups.withColumn(f"l_{a}_{b}", F.sqrt(rest) if i == j else rest / F.col(f"l_{b}_{b}"))
    return groups


def _distances(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """``vectors`` with the squared Mahalanobis distance to the centre of their group."""
    joined = vectors.join(groups, "group", "left")
    names, total = list(FEATURES), F.lit(0.0)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        joined = joined.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
        total = total + F.col(f"z_{a}") * F.col(f"z_{a}")
    return joined.select(*vectors.columns, total.alias("distance"))


def _moments(core: DataFrame, widen: float) -> DataFrame:
    """Centre and covariance of each group; the covariance widened, and at least the spread of no interest."""
    names = list(FEATURES)
    means = [F.avg(a).alias(f"m_{a}") for a in names]
    spreads = [(F.covar_pop(a, b) * widen + (FEATURES[a] ** 2 if a == b else 0)).alias(f"c_{a}_{b}")
               for i, a in enumerate(names) for b in names[i:]]
    return written(_cholesky(core.groupBy("group").agg(*means, *spreads)), "quality")


def outlier_distances(stats: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """``stats`` with ``distance``, the squared distance to documents of the same language and source.

    Starts from each group's medians and then, a few times over, takes the
    closest half of the vectors and computes centre and covariance
    anew. NULL languages and sources are groups like others.
    """
    counts = written(stats.groupBy(F.col(language).alias("l"), F.col(source).alias("s")).count(), "quality")
    own = F.when(F.col("count") >= SMALLEST_GROUP, F.struct("l", "s"))
    vectors = _vectors(stats).join(counts, F.col(language).eqNullSafe(F.col("l")) & F.col(source).eqNullSafe(F.col("s")))
    vectors = vectors.withColumn("group", F.to_json(F.coalesce(own, F.struct("l", F.lit(None).cast("string").alias("s"))),
                                                    {"ignoreNullFields": "false"}))
    vectors = written(vectors.drop("l", "s", "count"), "quality")
    size = len(FEATURES)
    widen = CORE / chi_square_share(chi_square_limit(CORE, size), size + 2)
    middle = vectors.groupBy("group").agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in FEATURES])
    flat = {f"c_{a}_{b}": F.lit(FEATURES[a] ** 2 if a == b else 0.0)
            for i, a in enumerate(FEATURES) for b in list(FEATURES)[i:]}
    groups = written(_cholesky(middle.withColumns(flat)), "quality")
    for _ in range(ROUNDS):
        placed = _distances(vectors, groups)
        limit = written(placed.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")), "quality")
        groups = _moments(placed.join(limit, "group").where("distance <= limit"), widen)
    return _distances(vectors, groups).drop("group", *FEATURES)


def judged(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` without the text, with its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is NULL for documents that fail the fixed limits; they take no
    part in the comparison. Columns of ``docs`` that have the name of a result give way to it.
    """
    others = [c for c in docs.columns if c != text and c.lower() not in RESULTS]
    packed = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"), F.col(language).alias("language"),
                         F.col(source).alias("source"))
    stats = written(text_statistics(packed).withColumn("base_failed", fails_limits()), "quality")
    passed = outlier_distances(stats.where(~F.col("base_failed")), "language", "source")
    limit = chi_square_limit(PASSING, len(FEATURES))
    return (passed.withColumn("kept", F.col("distance") <= limit)
            .unionByName(stats.where("base_failed").withColumns(
                {"distance": F.lit(None).cast("double"), "kept": F.lit(False)}))
            .select("row.*", *RESULTS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept", "distance")
