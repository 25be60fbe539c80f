"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the input table directory. All
stages but the last preserve the document schema, including any extra columns. Texts may be of any
length that fits in a task, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import mixing
from lexigraph.llm.exact_copies import drop_exact_duplicates
from lexigraph.llm.memory import limit_arrow_batch_size
from lexigraph.llm.packing import pack_documents
from lexigraph.llm.queries import read_table, training_labels
from lexigraph.llm.simhash import drop_near_duplicates
from lexigraph.llm.toxicity import drop_toxic, fit_toxicity
from lexigraph.plans.lineage import ensure_materialized, fresh_table, release_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and filter out toxic rows.

    Null text is scored as an empty string, and each row is scored independently, even duplicates.
    The result is materialized here because the Arrow batch size is resolved at execution time.
    """
    with limit_arrow_batch_size(spark):
        return fresh_table(
            drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))
        )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Null, empty and blank texts form one cluster. Different texts that share an id are evaluated
    separately.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample rows to source weights 1, 2, 3, 1, ... Repeated rows keep their id.

    Null counts as a separate source. Null and empty texts have zero weight and are sampled along
    with their source.
    """
    return mixing.mix_documents(
        docs, mixing.build_cyclic_recipe(mixing.document_sizes(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences, with token ids and a CRC-32 per segment.

    A null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = ensure_materialized(stage(spark, docs, sf_dir))
        release_tables(previous_docs)
    return docs
