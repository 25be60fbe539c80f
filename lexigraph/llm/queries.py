"""Queries that run each operator with its production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import mixing, toxicity
from lexigraph.llm.capture_index import build_capture_index
from lexigraph.llm.exact_copies import find_exact_duplicates
from lexigraph.llm.katz import fit_katz
from lexigraph.llm.licenses import scan_licenses
from lexigraph.llm.neighbours import build_index
from lexigraph.llm.packing import pack_documents
from lexigraph.llm.repeats import remove_repeated_passages
from lexigraph.llm.secret_ledger import SecretLedger, format_spans
from lexigraph.llm.secret_rules import BASE_RULES
from lexigraph.llm.simhash import find_near_duplicates
from lexigraph.llm.token_alignment import tokenize_with_both
from lexigraph.llm.warc import read_warc, write_warc
from lexigraph.plans.lineage import new_work_folder

# Pages have no timestamp, so all of them are archived with this fixed capture time.
CRAWL_TIME = "2025-03-01T00:00:00Z"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% of ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def summarize_pieces(pieces: DataFrame) -> DataFrame:
    """Summarize packed pieces, replacing their token ids with a checksum."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def summarize_runs(collapsed_df: DataFrame) -> DataFrame:
    """Return each document's longest run, with checksums of its runs and collapsed text."""
    runs = F.col("runs")
    longest_position = F.array_position("runs.length", F.array_max("runs.length"))
    longest_run = F.get(runs, longest_position.cast("int") - 1)
    run_lines = F.transform(
        runs,
        lambda run: F.printf(
            F.lit("%s,%s,%s\n"), run["start"], run["length"], run["period"]
        ),
    )
    return collapsed_df.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in ("start", "length", "period")),
        F.floor(1000 * longest_run["length"] / longest_run["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words taken from each document for a mix with source weights 1, 2, 3, 1, ..."""
    sizes_df = mixing.document_sizes(read_table(spark, folder, "documents"))
    return mixing.build_mix_report(sizes_df, mixing.build_cyclic_recipe(sizes_df))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses mentioned in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the secrets in each document by running an initial scan with a new ledger."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = SecretLedger(spark, new_work_folder(spark, "secret-ledger"))
    return ledger.scan(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text digest and the id retained from its exact-duplicate group."""
    return find_exact_duplicates(
        read_table(spark, folder, "documents"), with_digests=True
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th one."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(embeddings.filter(F.col("vec_id") % 50 == 0))


def retrieval_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return summarize_pieces(pack_documents(read_table(spark, folder, "documents")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, folder))
    scored_df = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage and hash the remaining text."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return their capture index."""
    archive_dir = new_work_folder(spark, "archives")
    write_warc(
        read_table(spark, folder, "pages"),
        archive_dir,
        F.lit(CRAWL_TIME).cast("timestamp"),
    )
    return build_capture_index(
        read_warc(spark, archive_dir, with_payloads=False)
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "part",
        "position",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups_df = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document and report how common its alignment links are."""
    aligned_df = tokenize_with_both(read_table(spark, folder, "documents")).alignments()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned_df.withColumn("groups_sha256", digest).drop("groups")


def katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = fit_katz(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
