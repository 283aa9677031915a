"""Turn raw documents into a mixed, tokenised training corpus.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables_dir)``
and works on all that its predecessor kept; all but the last return the
columns of ``documents``.  ``run`` writes every stage's result as Parquet and
reads it again for the next one, so a lost executor or a stopped run costs one
stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, text_or_empty
from breakwatch.llm.exact_duplicates import exact_duplicates
from breakwatch.llm.mixing import mix_sources
from breakwatch.llm.near_duplicates import near_duplicates
from breakwatch.llm.quality import fit_quality, quality_score
from breakwatch.llm.tokenizing import MULTILINGUAL_RANKS, BytePairVocabulary, decode_ids, encode_documents
from breakwatch.sources.sinks import shared_folder

# Texts this similar (percent of their word shingles) are near copies.  Such a pair agrees in fewer signature entries than
# asked for with a probability below 1e-5.
NEAR_PERCENT, NEAR_MATCHES = 80, 36
# How often the mix may repeat a source.
MAX_REPEATS = 2.0


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, read_corpus(spark, tables_dir, "labels"))
    return docs.withColumn("_score", quality_score(model)).where("_score >= 0.5").drop("_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text.  Rows that repeat its id and text stay with it."""
    dropped = exact_duplicates(docs).where(~F.col("kept")).select("doc_id", F.col("text_sha256").alias("_sha256"))
    marked = docs.withColumn("_sha256", F.sha2(text_or_empty(), 256))
    return marked.join(dropped, ["doc_id", "_sha256"], "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.  An id that stands for any group stays."""
    standing = near_duplicates(docs, min_percent=NEAR_PERCENT, min_matches=NEAR_MATCHES).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    return docs.join(standing.where(~F.col("kept")), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of smaller sources, and lay all of them out in the order of the mix."""
    return mix_sources(docs, max_repeats=MAX_REPEATS).orderBy("_place").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode whole texts to ``token_ids``; ``intact`` tells whether decoding gives the text back."""
    vocabulary = BytePairVocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    encoded = encode_documents(docs, vocabulary)
    back = decode_ids(F.col("token_ids"), vocabulary)
    return encoded.select(
        *[c for c in docs.columns if c != "text"],
        "token_ids",
        F.size("token_ids").alias("n_tokens"),
        (back == text_or_empty().cast("binary")).alias("intact"),
    )


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; their results stay in one new folder of the shared one."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
