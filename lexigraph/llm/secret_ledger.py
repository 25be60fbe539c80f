"""Incremental secret scanning.

Each file version is content-addressed by its SHA-256, called its blob. The ledger records which
rule versions have scanned which blobs and where they matched, but never the secrets themselves.
A scan processes only new (blob, rule version) pairs, then joins the findings back to all paths.
Texts are scanned in place; only their hashes and findings are shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.documents import text_or_empty
from lexigraph.llm.key_filter import BloomFilter
from lexigraph.llm.matches import explode_match_spans, extract_matches_with_deltas
from lexigraph.llm.secret_rules import RULES, SecretRule
from lexigraph.plans.lineage import fresh_table
from lexigraph.plans.skew import size_aware_join
from lexigraph.sources.folders import VersionedFolders

_SCHEMAS = {
    "scanned": "blob binary, rules array<string>",
    "findings": "blob binary, rule string, start long, end long",
}


class SecretLedger:
    """Scan history stored in a folder, with one entry per scan.

    Incomplete entries are ignored. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._entries = VersionedFolders(spark, folder, "scan")

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Scan any new content and return ``(*keys, spans)`` for every row of ``versions``.

        ``keys`` identify a file version, such as a path and a commit, and may be null. ``spans``
        lists ``(kind, start, end)`` in code points, end exclusive, sorted by start and then by rule
        order. Null text is treated as empty, and text may be any length that fits in a row.
        Duplicate rows are preserved, other columns are ignored, and empty input gives an empty
        result.
        """
        texts = versions.select(
            F.struct(*keys).alias("path"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("blob"),
            F.xxhash64(*keys).alias("holder"),
            text_or_empty().alias("text"),
        )
        paths = fresh_table(texts.drop("text"))
        pending = self._unseen(paths, rules)
        # All blobs are missing the same rule versions unless different rule sets have scanned them.
        missing_version_sets = [
            row.rules for row in pending.select("rules").distinct().collect()
        ]
        if missing_version_sets:
            rule_sets = (
                [rule for rule in rules if rule.version in missing]
                for missing in missing_version_sets
            )
            self._record(
                pending,
                reduce(DataFrame.union, (_scan(texts, pending, r) for r in rule_sets)),
            )
        return size_aware_join(paths, self._spans(rules), ["blob"], "left").select(
            "path.*", F.coalesce("spans", F.array()).alias("spans")
        )

    def scanned(self) -> DataFrame:
        """Return ``(blob, rules)``: one row per scan of a blob, with the rule versions applied."""
        return self._read("scanned")

    def findings(self) -> DataFrame:
        """Return ``(blob, rule, start, end)`` for the findings of all rule versions ever run."""
        return self._read("findings")

    def _unseen(self, paths: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return ``(blob, holder, rules)`` for blobs with rule versions that have not yet run.

        ``holder`` is the key hash of one representative row containing the blob.
        """
        scanned = (
            self.scanned()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        required_versions = F.lit([rule.version for rule in rules])
        missing_versions = F.array_except(
            required_versions, F.coalesce("seen", F.array())
        )
        return fresh_table(
            paths.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned, "blob", "left")
            .select("blob", "holder", missing_versions.alias("rules"))
            .filter(F.size("rules") > 0)
        )

    def _record(self, pending: DataFrame, findings: DataFrame) -> None:
        def write_entry(entry_path: str) -> None:
            findings.write.parquet(f"{entry_path}/findings")
            pending.select("blob", "rules").write.parquet(f"{entry_path}/scanned")

        latest = self._entries.latest()
        self._entries.add(latest[0] + 1 if latest else 0, write_entry)

    def _spans(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return ``(blob, spans)`` for the blobs with findings from the given rule versions."""
        rule_order = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule")
        )
        kinds = F.lit([rule.kind for rule in rules])
        spans = F.transform(
            F.sort_array(F.collect_list(F.struct("start", "order", "end"))),
            lambda span: F.struct(
                F.element_at(kinds, span["order"]).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        current_findings = (
            self.findings()
            .withColumn("order", rule_order.cast("int"))
            .filter(F.col("order") > 0)
        )
        return fresh_table(current_findings.groupBy("blob").agg(spans.alias("spans")))

    def _read(self, part: str) -> DataFrame:
        folders = [f"{entry}/{part}" for entry in self._entries.complete().values()]
        return self.spark.read.schema(_SCHEMAS[part]).parquet(*folders)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _scan(
    texts: DataFrame, pending: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Scan one representative row of each blob that is missing exactly these rules.

    The Bloom filter admits a few false positives; the semi join drops findings from other blobs.
    """
    blobs = pending.filter(
        F.col("rules") == F.array_distinct(F.lit([r.version for r in rules]))
    )
    candidates, _ = BloomFilter(blobs, ["blob", "holder"]).split(texts)
    return _find_secrets(candidates, rules).join(blobs, "blob", "left_semi")


def _find_secrets(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``(blob, rule, start, end)`` for every match in the ``(blob, text)`` rows."""
    text = F.col("text")
    rule_matches, is_valid = [], F.lit(False)
    for rule in rules:
        is_hit = text.contains(rule.keyword) & text.rlike(rule.pattern)
        matches = F.when(
            is_hit, extract_matches_with_deltas(text, F.lit(rule.pattern), F.length)
        )
        rule_matches.append(
            F.struct(F.lit(rule.version).alias("rule"), matches.alias("matches"))
        )
        value = (
            F.regexp_extract("match", rule.pattern, rule.group)
            if rule.group
            else "match"
        )
        is_valid |= (F.col("rule") == rule.version) & (
            F.length(value) >= rule.min_length
        )
    hits = blobs.select("blob", F.inline(F.array(*rule_matches))).filter(
        F.col("matches").isNotNull()
    )
    return (
        explode_match_spans(hits, ["blob", "rule"], F.col("matches"))
        .filter(is_valid)
        .drop("match")
    )
