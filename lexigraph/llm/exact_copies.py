"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Each stage rules out the documents that are unique in their group. Only the remaining candidates
have their full text hashed, within their source partition, so text is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.documents import select_texts_with_id, exclude_documents
from lexigraph.llm.key_filter import BloomFilter
from lexigraph.plans.lineage import fresh_table
from lexigraph.plans.skew import size_aware_join

PREFIX_CHARS = 128


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, with_digests: bool = False
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)``, keeping the largest ``doc_id`` for each text.

    Texts are compared without normalization, and null equals empty. Rows with the same id and text
    count as one document, and rows with a null id are dropped. Distinct texts sharing an id each get
    a row. Texts may be any length, other columns are ignored, and empty input gives an empty result.
    ``with_digests`` adds ``text_sha256``, which also requires hashing the texts ruled out early.
    """
    prefix_hash = F.xxhash64(F.left("text", F.lit(prefix_chars)))
    texts = select_texts_with_id(docs).withColumns(
        {"length": F.octet_length("text"), "prefix": prefix_hash}
    )
    fingerprints = fresh_table(texts.drop("text"))
    same_length = size_aware_join(
        fingerprints,
        _find_duplicate_keys(fingerprints, "length"),
        ["length"],
        "left_semi",
    )
    candidate_filter = BloomFilter(
        _find_duplicate_keys(same_length, "length", "prefix"), ["length", "prefix"]
    )

    _, unique_docs = candidate_filter.split(texts if with_digests else fingerprints)
    candidates, _ = candidate_filter.split(texts)
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = fresh_table(candidates.select("doc_id", digest).distinct())
    groups = fresh_table(
        digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    grouped = size_aware_join(digests, groups, ["digest"])
    singletons = unique_docs.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    columns = ["doc_id", "keep_id", "group_size", F.expr("doc_id = keep_id AS kept")]
    if with_digests:
        grouped = grouped.withColumn("text_sha256", F.lower(F.hex("digest")))
        singletons = singletons.withColumn("text_sha256", F.sha2("text", 256))
        columns.append("text_sha256")
    return grouped.select(columns).union(singletons.select(columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, once each and with all their columns."""
    duplicates = find_exact_duplicates(docs, with_digests=True).filter(~F.col("kept"))
    return exclude_documents(
        docs, duplicates.withColumnRenamed("text_sha256", "text_key"), _digest
    )


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return fresh_table(
        df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
