"""A persistent table of cumulative word counts across all merged runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.sources.keyed_table import KeyedTable

# Wide enough to sum 64-bit counts without overflow.
_TOTAL_TYPE = "decimal(38,0)"

_SCHEMA = f"word string, total {_TOTAL_TYPE}, last_run string, last_added {_TOTAL_TYPE}"


class WordTotals:
    """Running totals with one row per word. Merged runs are tracked, so merges are idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, ["word"])

    def runs(self) -> list[str]:
        """Return the names of the merged runs, oldest first."""
        return [metadata["run"] for metadata in self._table.notes()]

    def merge(self, counts: DataFrame, run: str) -> None:
        """Add a run's ``(word, n)`` rows to the totals. No-op if the run was already merged."""
        if run in self.runs():
            return
        delta_df = counts.groupBy("word").agg(
            F.sum(F.col("n").cast(_TOTAL_TYPE)).alias("last_added")
        )
        updates_df = delta_df.join(
            self._table.read().select("word", "total"), "word", "left"
        ).withColumns(
            {
                "total": F.coalesce("total", F.lit(0)) + F.col("last_added"),
                "last_run": F.lit(run),
            }
        )
        self._table.upsert(updates_df, self._table.next_version(), run=run)

    def report(self) -> DataFrame:
        """Return ``(word, n_stored, n_new, n_total)``: counts before, in and after the latest run.

        A sum that overflows 64 bits is reported as null, but remains exact in the table.
        """
        in_latest_run = F.col("last_run").isin(self.runs()[-1:])
        n_new = F.when(in_latest_run, F.col("last_added")).otherwise(0)
        sums = {
            "n_stored": F.col("total") - n_new,
            "n_new": n_new,
            "n_total": F.col("total"),
        }
        return self._table.read().select(
            "word",
            *(value.try_cast("long").alias(name) for name, value in sums.items()),
        )
