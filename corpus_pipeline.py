"""From raw documents to token ids for training, in five stages.

Every stage takes the session, the documents that the stage before it kept, and
the data folder, and returns a DataFrame; all but the last return the columns of
``documents``. Each result is written to the shared folder before the next stage
reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.llm import byte_bpe, language_id, mixing, secrets, simhash
from carecycle.llm.arrow_text import limit_batches
from carecycle.llm.common import read_table
from carecycle.session import written

#: A text belongs to a language if the model gives it at least this probability.
LEAST_PROBABILITY = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing label is filled in.

    Documents without text or letters, and those in no language with enough
    certainty, go. If no document with a text is labelled, no language can be learned,
    and every document with letters stays, without a label.
    """
    limit_batches(spark)
    model = language_id.learn(docs)
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = docs.withColumn("_found", language_id.identified(F.col("text"), model))
    return (found.where((F.col("_found.language") != language_id.UNDETERMINED)
                        & (F.col("_found.score") >= LEAST_PROBABILITY))
            .withColumn("lang", F.coalesce("lang", "_found.language")).drop("_found"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most four bits."""
    limit_batches(spark)
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts masked."""
    limit_batches(spark)
    return (docs.withColumn("text", secrets.without_secrets(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh 1, 2, 3 in turn, at most three epochs each."""
    return mixing.mixed_documents(docs, mixing.repeating_weights(1, 2, 3), max_epochs=3)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document of the mix."""
    limit_batches(spark)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return byte_bpe.encode_documents(docs, ranks).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents in ``folder`` after all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
