"""Removal of boilerplate lines shared by many sites, such as notices and footers.

The number of distinct sites per line is estimated with a HyperLogLog sketch. Sketches merge before
the shuffle, so a line on a million sites costs one small row per task. Only lines whose estimate is
within the error margin of the threshold are counted exactly.

The sketch aggregation is the only shuffle that involves every line. For the exact counts and the
removal, lines are first filtered map-side against a broadcast table of bounded size.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm import corpus
from playledger.llm.corpus import DOC_KEY
from playledger.llm.joins import join_on_hash, bloom_prefilter
from playledger.sources.scratch import materialize

MIN_SITES = 10
SKETCH_BITS = 12
ERROR_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites, preserving all document columns.

    Lines are split on line feeds and trimmed for comparison. Blank lines are kept, and null sites
    are not counted. No rows are dropped: null text stays null, and text that is all boilerplate
    becomes empty. The ``n_chars`` column, if present, is recomputed when the text changes.
    """
    flagged_docs = _flag_boilerplate_lines(docs, site_col, min_sites)
    updated_row = F.col("row").withField("text", _remaining_text())
    if "n_chars" in docs.columns:
        length = F.length(_remaining_text()).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    cleaned_row = F.when(F.col("removed").isNull(), F.col("row")).otherwise(updated_row)
    return flagged_docs.select(F.inline(F.array(cleaned_row)))


def boilerplate_report(
    docs: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` as cleaned by ``remove_boilerplate``.

    The report has one row per input row. Null text counts as zero lines.
    """
    return _flag_boilerplate_lines(
        docs.select("doc_id", "text", site_col), site_col, min_sites
    ).select(
        corpus.doc_id(),
        F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("row.text"))
        .otherwise(_remaining_text())
        .alias("text"),
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct ``site`` values."""
    line_sites = lines.filter(F.col("site").isNotNull()).select("line", "site")
    error_margin = max(
        1, ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = line_sites.groupBy("line").agg(estimate.alias("sites"))
    candidates = materialize(
        estimates.filter(F.col("sites") >= min_sites - error_margin), "line-spread"
    )
    is_above_margin = F.col("sites") > min_sites + error_margin
    confirmed = _count_sites_exact(
        line_sites, candidates.filter(~is_above_margin)
    ).filter(F.col("sites") >= min_sites)
    return candidates.filter(is_above_margin).unionByName(confirmed).select("line")


def _count_sites_exact(line_sites: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate ``line`` with its exact number of distinct ``sites``.

    Rows are deduplicated before the shuffle and aggregated to one per line before the join, so
    heavily repeated lines do not cause skew.
    """
    hashed_lines = line_sites.select("*", _line_hash())
    return (
        bloom_prefilter(hashed_lines, candidates.select(_line_hash()), "line_hash")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .join(candidates.select("line"), "line")
    )


def _line_hash() -> Column:
    return F.xxhash64("line").alias("line_hash")


def _flag_boilerplate_lines(
    docs: DataFrame, site_col: str, min_sites: int
) -> DataFrame:
    """Return each ``row`` struct with its boilerplate line numbers in ``removed`` (null if none)."""
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col)).alias("site")
    trimmed = F.btrim("content", F.lit(" \t\r\f\v\u00a0"))
    lines = (
        corpus.select_keyed_texts(docs, site_hash)
        .select(
            *DOC_KEY,
            "site",
            F.posexplode(F.split("text", "\n")).alias("number", "content")
        )
        .filter(trimmed != "")
        .select(*DOC_KEY, "site", "number", F.unhex(F.md5(trimmed)).alias("line"))
    )
    lines = materialize(lines, "lines")
    boilerplate = find_boilerplate_lines(lines, min_sites).select(
        _line_hash(), F.col("line").alias("listed")
    )
    removed_lines = (
        join_on_hash(lines.select("*", _line_hash()), boilerplate, "line_hash")
        .filter(F.col("line") == F.col("listed"))
        .groupBy(DOC_KEY)
        .agg(F.collect_set("number").alias("removed"))
    )
    return corpus.select_keyed_rows(docs).join(removed_lines, DOC_KEY, "left")


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed")
        )
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    # Wrap the lines in a one-element array so that the text is split once, not once per line.
    return F.transform(F.array(F.split("row.text", "\n")), join_remaining_lines)[0]
