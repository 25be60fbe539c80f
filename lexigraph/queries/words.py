"""Queries that compare word usage between the two corpora and across document sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.jobs.word_totals import WordTotals
from lexigraph.jobs.words import run_common_words, sort_counts, store_common_counts
from lexigraph.operators.words import (
    common,
    many_corpora,
    near_matches,
    sketches,
    statistics,
    stems,
    stoplist,
    tokens,
)
from lexigraph.plans.lineage import scratch_folder, new_work_folder
from lexigraph.sources.lines import (
    filter_accepted,
    export_lines,
    is_single_line,
    filter_rejected,
)
from lexigraph.sources.ranked_files import (
    RANKED_WORDS_SCHEMA,
    read_ranked,
    read_ranked_with_positions,
)
from lexigraph.sources.tables import Tables
from lexigraph.sources.word_files import parse_counts


def common_words(spark: SparkSession, folder: str) -> DataFrame:
    """Run the common-words job end to end on text files and return its ranked output."""
    work_dir = new_work_folder(spark, "common-words")
    with scratch_folder(spark, "texts") as text_dir:
        input_paths = _export_comparison_inputs(Tables(spark, folder), text_dir)
        run_common_words(
            spark, *input_paths, f"{work_dir}/counts", f"{work_dir}/ranked"
        )
    return read_ranked(spark, f"{work_dir}/ranked", RANKED_WORDS_SCHEMA)


def common_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the counting stage: write the count files and return the counts for both sides."""
    return store_common_counts(
        *Tables(spark, folder).comparison(), new_work_folder(spark, "counts")
    )


def sort_count_file(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the sorting stage: rank the stored count lines and return them with positions."""
    work_dir = new_work_folder(spark, "sort-counts")
    lines_df = Tables(spark, folder).read("count_lines")
    # A value with a line break would be read as two lines, either of which might look valid.
    is_exportable = is_single_line(F.col("line"))
    lines_df.filter(~is_exportable).write.parquet(f"{work_dir}/quarantine/rows")
    with scratch_folder(spark, "counts") as counts_dir:
        export_lines(lines_df.filter(is_exportable), "line", counts_dir)
        sort_counts(
            spark,
            counts_dir,
            f"{work_dir}/ranked",
            quarantine=f"{work_dir}/quarantine/lines",
        )
    return read_ranked_with_positions(spark, f"{work_dir}/ranked", RANKED_WORDS_SCHEMA)


def count_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored count lines that the sorting stage cannot parse, with the reason."""
    parsed_df = parse_counts(Tables(spark, folder).read("count_lines"))
    return filter_rejected(parsed_df).select("line_id", "folder", "line", "reason")


def common_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the current common-word counts into the stored counts and return the totals."""
    tables = Tables(spark, folder)
    totals = WordTotals(spark, new_work_folder(spark, "word-totals"))
    totals.merge(
        filter_accepted(parse_counts(tables.read("count_lines"))),
        run="stored count files",
    )
    totals.merge(
        common.intersect_counts(common.vocabulary(*tables.comparison())), run="corpora"
    )
    return totals.report()


def common_words_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 words common to both corpora."""
    return common.find_top_common_words(*Tables(spark, folder).comparison())


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word frequencies of the left corpus, including stop words."""
    return common.count_words(Tables(spark, folder).read("corpus_left"))


def tagged_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens of both corpora with their side and line ID, excluding stop words."""
    tokens_df = tokens.tokenize_sides(*Tables(spark, folder).comparison())
    return tokens_df.select("side", "line_id", "word")


def side_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combined vocabulary with word counts for each side."""
    return common.vocabulary(*Tables(spark, folder).comparison())


def common_words_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the common words, ignoring case and surrounding punctuation."""
    return common.find_common_normalized_words(*Tables(spark, folder).comparison())


def near_shared_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return words unique to one corpus that are at edit distance 1 from a word in the other."""
    return near_matches.find_fuzzy_word_matches(*Tables(spark, folder).comparison())


def word_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Return each normalized word with its stem, learned from the combined vocabulary."""
    return stems.build_stemmed_vocabulary(*Tables(spark, folder).comparison())


def common_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stems common to both corpora, even where the word forms differ."""
    return stems.find_common_stems(*Tables(spark, folder).comparison())


def common_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bigrams common to both corpora."""
    return common.find_common_bigrams(*Tables(spark, folder).comparison())


def common_words_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 common words for each site."""
    return common.find_common_words_by_site(*Tables(spark, folder).comparison())


def common_words_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative overlap between the corpora by day."""
    return statistics.compute_overlap_growth(*Tables(spark, folder).comparison())


def corpus_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute corpus similarity metrics based on vocabulary and word frequencies."""
    return statistics.compute_similarity(side_counts(spark, folder))


def distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words that are significantly more frequent in one corpus than in the other."""
    return statistics.find_distinctive_words(side_counts(spark, folder))


def word_frequency_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a power law to each corpus's word frequencies, including stop words."""
    left, right, _ = Tables(spark, folder).comparison()
    return statistics.fit_power_law(common.vocabulary(left, right))


def stopword_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens removed by each stop list entry and flag entries that can never match."""
    tables = Tables(spark, folder)
    left, right, _ = tables.comparison()
    return stoplist.measure_stopword_effect(left, right, tables.read("stopword_lines"))


def stopword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return words not in the stop list that appear on at least 5% of each corpus's pages."""
    return stoplist.find_stopword_candidates(*Tables(spark, folder).comparison())


def common_words_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words that appear in every document source."""
    return many_corpora.find_words_in_all_sources(
        Tables(spark, folder).read("documents")
    )


def source_overlap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the common words for each pair of document sources."""
    return many_corpora.compute_overlap_matrix(Tables(spark, folder).read("documents"))


def approx_vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the vocabulary sizes and their overlap, per day and overall."""
    return sketches.estimate_vocabulary_overlap(*Tables(spark, folder).comparison())


def approx_frequent_common_words(spark: SparkSession, folder: str) -> DataFrame:
    """Use a sketch to find words whose smaller per-side count is at least 1 in 5,000 tokens."""
    return sketches.find_frequent_common_words(*Tables(spark, folder).comparison())


def _export_comparison_inputs(tables: Tables, output_dir: str) -> tuple[str, str, str]:
    """Write both corpora and the stop list as text input for the job, and return their paths."""
    return (
        export_lines(tables.read("corpus_left"), "text", f"{output_dir}/left"),
        export_lines(tables.read("corpus_right"), "text", f"{output_dir}/right"),
        export_lines(tables.read("stopword_lines"), "line", f"{output_dir}/stop-list"),
    )
