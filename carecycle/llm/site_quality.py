"""Document quality from the text and from the site it came from.

A classifier gives each document's own evidence. Documents of one site, and of one
section of it, tend to be alike, so their averages serve as priors: a section's
average is shrunk toward that of its site, and a site's toward that of all
documents, the more the fewer documents stand behind it. How strongly is estimated
from the data: spread within groups against spread between them (empirical Bayes).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.llm.common import WORD, fold_of, read_table
from carecycle.session import written

EVIDENCE = ("symbols", "capitals", "word_length", "variety", "bars", "words", "crowding")


def evidence(text: Column) -> dict[str, Column]:
    """Numbers that tell prose from junk: signs, capitals, word length, variety of words, size."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    size, chars = F.greatest(F.size(words), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    variety = F.size(F.array_distinct(words)) / size
    return {"symbols": F.sqrt(F.regexp_count(text, F.lit(r"[#*$%&<>!]")) / chars),
            "capitals": F.sqrt(F.regexp_count(text, F.lit(r"\p{Lu}")) / chars),
            "word_length": F.log(chars / size),
            "variety": variety,
            "bars": F.sqrt(F.regexp_count(text, F.lit(r"\|")) / size),
            "words": F.log(size.cast("double")),
            "crowding": (1 - variety) / F.log(size + 2.0)}


def log_odds(share: Column) -> Column:
    share = F.greatest(F.least(share, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(share / (1 - share))


def shrinkage(groups: DataFrame) -> float:
    """How many documents a group's prior counts for: spread within groups over spread between them.

    ``groups`` has the number of documents ``n``, their ``mean`` and the squared
    deviations from it, ``within``, and the prior mean ``prior`` of each group.
    """
    total = groups.agg(F.sum("within").alias("within"), F.sum("n").alias("n"), F.count("*").alias("groups"),
                       F.sum(F.col("n") * (F.col("mean") - F.col("prior")) ** 2).alias("between")).first()
    if not total["n"] or total["n"] <= total["groups"]:
        return 1.0
    inside = total["within"] / (total["n"] - total["groups"])
    between = (total["between"] - total["groups"] * inside) / total["n"]
    return max(1e-6, min(inside / between, 1e6)) if between > 0 else 1e6


def shrunk(n: Column, total: Column, prior: Column, strength: Column) -> Column:
    """The mean of ``n`` values that add up to ``total``, drawn toward ``prior`` as if that stood for ``strength`` more."""
    return (total + strength * prior) / (n + strength)


def site_sums(scored: DataFrame) -> DataFrame:
    """One row per ``site`` and ``section`` with what their priors are made of, from all documents' own probability ``own``.

    ``site_n``, ``site_total`` and ``site_strength`` belong to the site, ``n``, ``total`` and ``strength``
    to the section. Sums are taken per section first, so a site of any size costs a few rows.
    """
    sections = written(
        scored.groupBy("site", "section")
        .agg(F.count("*").alias("n"), F.avg("own").alias("mean"), (F.var_pop("own") * F.count("*")).alias("within")),
        "sites")
    overall = sections.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).first()[0]
    total = F.sum(F.col("n") * F.col("mean"))
    squares = F.sum(F.col("within") + F.col("n") * F.col("mean") ** 2)
    sites = written(
        sections.groupBy("site").agg(F.sum("n").alias("sum_n"), (total / F.sum("n")).alias("site_mean"),
                                     (squares - total ** 2 / F.sum("n")).alias("site_within"))
        .select("site", F.col("sum_n").alias("n"), F.col("site_mean").alias("mean"),
                F.col("site_within").alias("within"), F.lit(overall).cast("double").alias("prior")), "sites")
    of_site = sites.select(F.col("site").alias("of"), F.col("n").alias("site_n"),
                           (F.col("n") * F.col("mean")).alias("site_total"), F.lit(shrinkage(sites)).alias("site_strength"),
                           F.col("prior").alias("overall"))
    of_site = of_site.withColumn("prior", shrunk(*[F.col(c) for c in ("site_n", "site_total", "overall", "site_strength")]))
    nested = written(sections.join(of_site, F.col("site").eqNullSafe(F.col("of"))).drop("of"), "sites")
    return nested.select("site", "section", "n", (F.col("n") * F.col("mean")).alias("total"),
                         F.lit(shrinkage(nested)).alias("strength"), "site_n", "site_total", "site_strength", "overall")


def with_priors(scored: DataFrame) -> DataFrame:
    """``scored`` with ``overall``, the mean of all, and ``prior``, what the others of its section and site let expect.

    A document's own evidence is no part of its prior, so it counts once; alone on its site, it gets the mean of all.
    """
    sums = written(site_sums(scored), "sites").withColumnsRenamed({"site": "of_site", "section": "of_section"})
    own, one = F.col("own"), F.lit(1)
    of_site = shrunk(F.col("site_n") - one, F.col("site_total") - own, F.col("overall"), F.col("site_strength"))
    prior = shrunk(F.col("n") - one, F.col("total") - own, of_site, F.col("strength"))
    return (scored.join(sums, F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section")))
            .select(*scored.columns, prior.alias("prior"), "overall"))


def scored_documents(docs: DataFrame, labels: DataFrame, site: str, section: str, key: str = "doc_id",
                     text: str = "text", label: str = "quality", labelled_rows: int = 200_000) -> DataFrame:
    """``key``, ``own`` (probability from the text alone), ``prior`` (from the others of its section) and ``score`` of every row.

    The classifier learns from about ``labelled_rows`` labels at most; site averages
    cover all documents. NULL sites and sections are groups of their own, and a
    null text counts as empty. Without labels of both kinds ``own`` is 0.5.
    """
    measured = written(docs.select(F.col(key).alias("key"), F.col(site).alias("site"), F.col(section).alias("section"),
                                   *[c.alias(n) for n, c in evidence(F.col(text)).items()]), "sites")
    marks = labels.dropna(subset=[key, label]).groupBy(F.col(key).alias("key")).agg(F.min(label).alias("label"))
    counted = marks.groupBy("label").count().collect()
    share = labelled_rows / max(1, sum(r["count"] for r in counted))
    known = written(measured.join(marks.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) / 1_000_003 < share), "key"),
                    "sites")
    if known.select("label").distinct().count() == 2:
        vectors = VectorAssembler(inputCols=list(EVIDENCE), outputCol="evidence")
        model = LogisticRegression(featuresCol="evidence", labelCol="label", regParam=1e-4).fit(vectors.transform(known))
        own = model.transform(vectors.transform(measured)).withColumn("own", vector_to_array("probability")[1])
    else:
        own = measured.withColumn("own", F.lit(0.5))
    own = written(own.select("key", "site", "section", "own"), "sites")
    total = log_odds(F.col("own")) + log_odds(F.col("prior")) - log_odds(F.col("overall"))
    return with_priors(own).select(F.col("key").alias(key), "own", "prior", (1 / (1 + F.exp(-total))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; its source is the site, its language the section.

    Labels of a fifth of the documents (``held_out``, by CRC-32 of the ID) are
    never used, so accuracy can be measured on them. ``kept`` is a score of 0.5 or
    more.
    """
    labels = read_table(spark, folder, "labels").where(fold_of("doc_id", 5) != 0)
    scored = scored_documents(read_table(spark, folder, "documents"), labels, "source", "lang")
    return scored.select("doc_id", F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         "own", "prior", "score", (F.col("score") >= 0.5).alias("kept"))
