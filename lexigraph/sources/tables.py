"""Schemas and readers for the Parquet input tables of the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lexigraph.sources.lines import filter_accepted
from lexigraph.sources.link_files import (
    parse_adjacency,
    parse_rank_state,
    parse_sightings,
)
from lexigraph.sources.word_files import parse_stopwords

CORPUS_SCHEMA = "line_id long, page string, written_at timestamp, text string"
LINES_SCHEMA = "line_id long, line string"
FETCH_SCHEMA = "change_id long, fetched_at timestamp, gone boolean, line string"
SIGHTING_SCHEMA = "pair_id long, seen_at timestamp, src string, dst string"

SCHEMAS = {
    "corpus_left": CORPUS_SCHEMA,
    "corpus_right": CORPUS_SCHEMA,
    "corpus_supplement": "line_id long, side string, text string",
    "stopword_lines": LINES_SCHEMA,
    "count_lines": "line_id long, folder string, line string",
    "adjacency_lines": LINES_SCHEMA,
    "rank_state_lines": LINES_SCHEMA,
    "recrawl_lines": FETCH_SCHEMA,
    "link_pairs": SIGHTING_SCHEMA,
    "page_reviews": "review_id long, page string, topic string, spam boolean",
    "search_lines": "search_id long, text string",
    "documents": "source string, text string",
}


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``SCHEMAS``, each stored as a file or subfolder ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stopwords(self) -> DataFrame:
        """Return the stopword list as ``(word)``."""
        return parse_stopwords(self.read("stopword_lines"))

    def comparison(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the left corpus, the right corpus and the stopword list."""
        return self.read("corpus_left"), self.read("corpus_right"), self.stopwords()

    def adjacency(self) -> DataFrame:
        """Return the adjacency lists of the current crawl as ``(page, links)``."""
        return parse_adjacency(self.read("adjacency_lines")).select("page", "links")

    def rank_state(self) -> DataFrame:
        """Return the valid rows of the stored rank state as ``(page, rank, links)``."""
        state = filter_accepted(parse_rank_state(self.read("rank_state_lines")))
        return state.select("page", "rank", "links")

    def fetches(self) -> DataFrame:
        """Return the recrawl fetches as ``(change_id, fetched_at, gone, page, links)``."""
        return parse_adjacency(self.read("recrawl_lines"))

    def sightings(self) -> DataFrame:
        """Return the valid rows of the edge list as ``(pair_id, seen_at, src, dst)``."""
        return filter_accepted(parse_sightings(self.read("link_pairs")))

    def reviews(self) -> DataFrame:
        """Return the manually assigned page labels as ``(review_id, page, topic, spam)``."""
        return self.read("page_reviews")
