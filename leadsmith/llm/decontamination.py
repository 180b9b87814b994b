"""Detect and remove benchmark contamination in a training corpus, using only Spark SQL.

Hashes of the benchmark's word n-grams are broadcast, and each document's n-grams are looked up
during the scan. Only candidate matches are passed on for exact comparison.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions.sql import unique_column_name
from leadsmith.llm.tables import select_id_and_text, row_key, save, exclude_by_row_key
from leadsmith.operators.joins import LookupTable, join_lookup
from leadsmith.runtime import limit

# Non-alphanumeric ASCII characters are word separators.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Each hash sets three bits in one 64-bit Bloom filter slot. _SLOT_BYTES is the broadcast size of a slot.
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(key >> {shift} & 63))" for shift in (46, 52, 58)
)
_SLOT_BYTES = 24


def _extract_words(text: Column) -> Column:
    ascii_lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(ascii_lowercased)
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _explode_ngrams(tokenized_df: DataFrame, ngram_sizes: list[int]) -> DataFrame:
    """Explode ``words`` into one row per ``start`` and n-gram ``size``. ``key`` is null for incomplete n-grams."""
    positions_df = tokenized_df.select(
        "*", F.posexplode_outer("words").alias("start", "word")
    )
    spans_df = positions_df.withColumn(
        "size",
        (
            F.explode(F.lit(ngram_sizes))
            if len(ngram_sizes) > 1
            else F.lit(ngram_sizes[0])
        ),
    )
    hash_cases = (
        f"WHEN {size} THEN xxhash64({', '.join(f'words[start + {i}]' for i in range(size))})"
        for size in ngram_sizes
    )
    key_expr = (
        f"if(start + size <= size(words), CASE size {' '.join(hash_cases)} END, NULL)"
    )
    ngram_expr = "concat_ws(' ', slice(words, start + 1, size))"
    return spans_df.selectExpr("*", f"{key_expr} AS key", f"{ngram_expr} AS gram").drop(
        "words", "word"
    )


def _build_benchmark_ngrams(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return the distinct n-grams with the ``items`` containing them, and a list of up to ``window`` n-gram sizes."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), _extract_words(F.col("text")).alias("words")
    )
    items_df = items_df.where("size(words) > 0").withColumn(
        "own_size", F.expr(f"least(size(words), {window})")
    )
    ngram_sizes = sorted(
        row.own_size for row in items_df.select("own_size").distinct().collect()
    ) or [window]
    ngrams_df = _explode_ngrams(items_df, ngram_sizes).where(
        "size = own_size AND key IS NOT NULL"
    )
    return (
        save(
            ngrams_df.groupBy("key", "gram").agg(
                F.collect_set("item_id").alias("items")
            )
        ),
        ngram_sizes,
    )


def _flag_candidate_ngrams(
    document_ngrams: DataFrame, benchmark_ngrams: DataFrame
) -> DataFrame:
    """Flag document n-grams that may occur in the benchmark as ``listed``, without shuffling them.

    Falls back to a Bloom filter when the set of benchmark hashes is too large to broadcast.
    """
    hash_lookup = LookupTable(
        benchmark_ngrams.selectExpr("key", "true AS listed").distinct(), ["key"]
    )
    if hash_lookup.is_small:
        return hash_lookup.attach(document_ngrams)
    slot = F.pmod(
        "key",
        F.lit(
            max(
                limit(benchmark_ngrams.sparkSession, "broadcastBytes") // _SLOT_BYTES, 1
            )
        ),
    )
    bloom_filter_df = hash_lookup.table.groupBy(slot.alias("slot")).agg(
        F.bit_or(F.expr(_BLOOM_MASK_EXPR)).alias("bits")
    )
    joined_df = document_ngrams.withColumn("slot", slot).join(
        F.broadcast(bloom_filter_df), "slot", "left"
    )
    return joined_df.withColumn(
        "listed", F.expr(f"(bits | {_BLOOM_MASK_EXPR}) = bits")
    ).drop("slot", "bits")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_denominator: int = 20,
) -> DataFrame:
    """Find the words in each document covered by an n-gram from a benchmark item (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words, or all words of a shorter item. Matching ignores ASCII
    case and punctuation. Returns one row per input row with ``doc_id``, ``n_words``, ``hit_words``
    (zero-based positions), ``item_ids`` (sorted as strings), ``contaminated`` (at least
    ``1 / threshold_denominator`` of the words match) and ``row_key``. The benchmark may be of any
    size: a larger one only produces more candidates to verify.

    Null text has no words in either input, and long texts are never truncated. Items with a null id
    still match but are omitted from ``item_ids``. Documents with a null id and duplicate rows are
    checked like any other. Other columns are ignored. An empty corpus returns no rows, and an empty
    benchmark produces no matches.
    """
    benchmark_ngrams, ngram_sizes = _build_benchmark_ngrams(benchmark, window)
    texts_df = select_id_and_text(documents, row_key().alias("row_key"))
    tokenized_df = texts_df.select(
        "row_key", _extract_words(F.col("text")).alias("words")
    )
    document_ngrams = _explode_ngrams(
        tokenized_df.withColumn("n_words", F.size("words").cast("long")), ngram_sizes
    )
    # Always keep each row's first n-gram so that clean documents are reported from the same scan.
    document_ngrams = document_ngrams.withColumn(
        "opens", F.expr(f"coalesce(start, 0) = 0 AND size = {ngram_sizes[0]}")
    )
    candidates_df = _flag_candidate_ngrams(document_ngrams, benchmark_ngrams).where(
        "opens OR listed"
    )
    candidates_df = save(
        candidates_df.withColumn("gram", F.when(F.col("listed"), F.col("gram")))
    )
    verified_df = join_lookup(candidates_df, benchmark_ngrams.drop("key"), ["gram"])

    hit_positions_expr = (
        "collect_list(if(items IS NOT NULL, sequence(start, start + size - 1), NULL))"
    )
    matches_df = verified_df.groupBy("row_key", "n_words").agg(
        F.count_if("opens").alias("copies"),
        F.expr(
            f"sort_array(array_distinct(flatten({hit_positions_expr}))) AS hit_words"
        ),
        F.expr("sort_array(array_distinct(flatten(collect_set(items)))) AS item_ids"),
    )
    contaminated_expr = f"size(hit_words) > 0 AND {threshold_denominator}L * size(hit_words) >= n_words AS contaminated"
    expanded_df = matches_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return expanded_df.selectExpr(
        "row_key.doc_id",
        "n_words",
        "hit_words",
        "item_ids",
        contaminated_expr,
        "row_key",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_denominator: int = 20,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    return exclude_by_row_key(
        documents,
        find_contamination(documents, benchmark, window, threshold_denominator).where(
            "contaminated"
        ),
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and columns."""
    key_col = unique_column_name(documents, "row_key")
    hits_col = unique_column_name(documents, "hit_words")
    matches_df = find_contamination(documents, benchmark, window).where(
        "size(hit_words) > 0"
    )
    matches_df = (
        matches_df.select("row_key", "hit_words").toDF(key_col, hits_col).distinct()
    )
    joined_df = join_lookup(
        documents.withColumn(key_col, row_key()), matches_df, [key_col]
    )

    # Split before each word. The prepended space ensures that the first segment is never a word.
    split_text = F.split(
        F.concat(F.lit(" "), "text"), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
    )

    def remove_matched_words(segments: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(-1), F.size(segments) - 2), hits_col
        )
        return F.substr(
            F.array_join(
                F.transform(
                    retained_positions, lambda position: F.get(segments, position + 1)
                ),
                "",
            ),
            F.lit(2),
        )

    cleaned_text = F.transform(F.array(split_text), remove_matched_words)[0]
    return joined_df.withColumn(
        "text", F.when(F.isnull(hits_col), F.col("text")).otherwise(cleaned_text)
    ).drop(key_col, hits_col)
