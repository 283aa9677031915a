"""How filters interact: what each removes in every order in which they can be applied.

Every document becomes a mask with one bit for each filter that it fails, and
documents with equal masks are one cell.  A recursive query extends prefixes
of filters by the filters that they do not use yet, carries the bits applied so
far and joins the mask cells: each level tells what its last filter does to every mask.
The numbers of documents in the cells turn that into counts.  The recursion sees
masks alone, so its size follows the number of filters, not that of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, text_or_empty
from breakwatch.sources.sinks import use_shared_checkpoints

# White space between words, as a regular expression.
_SPACE = r"[\x20\x09-\x0D]+"

# Prefixes of filters with the effect of their last filter on each mask.
_PREFIXES_SQL = """
WITH RECURSIVE steps(prefix, step, applied, bit, mask) AS (
    SELECT '', 0, 0, 0, mask FROM {masks}
    UNION ALL
    SELECT /*+ BROADCAST(f) */ concat(prefix, letter), step + 1, applied | filter_bit, filter_bit, mask
    FROM steps JOIN {filters} AS f ON applied & filter_bit = 0
)
SELECT prefix, step, mask,
       mask & applied = 0 AS kept,
       mask & applied = bit AS removed,
       mask & bit <> 0 AND mask & applied <> bit AS redundant,
       mask = bit AS unique_fails
FROM steps WHERE step > 0
"""


def failed_filters(text: Column) -> dict[str, Column]:
    """Quality filters that read nothing but the text; each is true where a text fails.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: more than 2% of the characters
    are capital letters A to Z.  D: the text has one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals.cast("long") > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeats_earlier(docs: DataFrame, id_column: str, digest: str) -> DataFrame:
    """``docs`` with ``_repeats``: whether a row with a smaller id has the same digest.

    The join looks for the first id of each digest among the rows' own, so copies of one text are spread by their ids.
    """
    first = docs.groupBy(F.col(digest).alias("_digest")).agg(F.min(id_column).alias("_first")).where("_first IS NOT NULL")
    is_first = (docs[digest] == first["_digest"]) & (docs[id_column] == first["_first"])
    repeats = F.col("_first").isNull() & F.col(id_column).isNotNull()
    return docs.join(first, is_first, "left").withColumn("_repeats", repeats).drop("_digest", "_first")


def audit_filters(cells: DataFrame, letters: str, measures: dict[str, str]) -> DataFrame:
    """Counts for every part, order of the filters and step.

    ``cells`` has ``part``, ``mask`` (bit i stands for failing the filter ``letters[i]``), ``documents`` and the
    columns of ``measures``, which maps a further count of removed documents to its column.  Repeated cells
    add up.  An empty table gives an empty result.
    """
    spark = cells.sparkSession
    use_shared_checkpoints(spark)
    filters = spark.createDataFrame([(c, 1 << i) for i, c in enumerate(letters)], "letter string, filter_bit int")
    steps = spark.sql(_PREFIXES_SQL, masks=cells.select("mask").distinct(), filters=filters).checkpoint()

    def total(condition: str, column: str = "documents") -> Column:
        return F.sum(F.when(F.col(condition), F.col(column)).otherwise(0))

    prefixes = (
        cells.join(steps, "mask")
        .groupBy("part", "prefix", "step")
        .agg(
            *[total(c).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")],
            *[total("removed", column).alias(name) for name, column in measures.items()],
        )
        # A prefix begins as many orders as the filters that it leaves out can have.
        .withColumn("_orders", F.factorial(F.lit(len(letters)) - F.col("step")))
        .withColumn("shapley", F.sum(F.col("removed") * F.col("_orders")).over(Window.partitionBy("part", F.substring("prefix", -1, 1))))
    )
    whole = steps.where(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    orders = whole.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))).withColumn(
        "prefix", F.expr("substring(filter_order, 1, step)")
    )
    numbers = ["kept", "removed", "redundant", "unique_fails", *measures, "shapley"]
    return prefixes.join(F.broadcast(orders), ["prefix", "step"]).select("part", "filter_order", "step", *numbers)


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by source and by which of the filters A to E they fail.

    E: an identical text has a smaller ``doc_id``, wherever it stands.  A null text is empty and a null source is
    the empty string; rows that repeat an id count each.  A document counts as good or toxic if any row of its labels
    says so.  Rows without ``doc_id`` fail E never and have no labels.
    """
    use_shared_checkpoints(docs.sparkSession)
    text = text_or_empty()
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failed_filters(text).values())]
    # A row without its text is small: it is stored once, and the texts are read once.
    marked = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("_sha256"), sum(bits[1:], bits[0]).alias("mask")
    ).checkpoint()
    of_document = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    labelled = marked.join(of_document, "doc_id", "left")
    mask = F.col("mask") + F.when(F.col("_repeats"), 16).otherwise(0)
    return (
        repeats_earlier(labelled, "doc_id", "_sha256")
        .groupBy("part", mask.alias("mask"))
        .agg(F.count(F.lit(1)).alias("documents"), F.count("good").alias("good"), F.count("toxic").alias("toxic"))
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from every source, in each of their 120 orders."""
    cells = filter_cells(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels")).checkpoint()
    return audit_filters(cells, "ABCDE", {"good_lost": "good", "toxic_lost": "toxic"})
