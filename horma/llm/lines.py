"""Remove lines repeated across many documents, such as menus and licence notices.

Only line hashes are sorted. The result is a small bitmap for each document with lines to drop, and
the text is read again only to apply that bitmap. Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    dense_rank,
    desc,
    expr,
    first,
    flatten,
    getbit,
    length,
    lit,
    lower,
    map_from_entries,
    map_values,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from horma.llm.frames import (
    merge_result_columns,
    materialize_lookup_table,
    get_shuffle_partitions,
)
from horma.runtime import scratch_scope, settle_as_table

WHITE_SPACE = " \t\n\v\f\r"
WORD_BITS = 64

# Two independent hashes: 64 bits alone would collide among the lines of a large corpus.
_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


def dedup_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    with_counts: bool = True,
) -> DataFrame:
    """Drop duplicate lines from the `text` of `docs`; see `keep_bitmaps` and `apply_bitmaps`.

    Other columns are preserved regardless of their names. Empty input returns an empty DataFrame.
    """
    return apply_bitmaps(
        docs, keep_bitmaps(docs, min_length, min_documents), with_counts
    )


def keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Build a bitmap of lines to keep for each row of `docs` (doc_id, text) with lines to drop.

    Lines are split on LF and compared after trimming ASCII whitespace and lowercasing A-Z. A line
    of at least `min_length` code points that appears in at least `min_documents` documents is kept
    only in the one with the largest id, which retains every occurrence. Rows that share an id count
    as one document. Rows with a null id are neither counted nor modified.

    Returns `doc_id`, `text_hash` and `keep`, a map from word index w to the 64-bit mask of the lines
    starting at 64w, least significant bit first. All-ones words are omitted, as are documents with
    no lines to drop.
    """
    with scratch_scope() as persist_result:
        occurrences = settle_as_table(_line_occurrences(docs, min_length))
        return persist_result(
            _build_bitmaps(_find_duplicate_occurrences(occurrences, min_documents))
        )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Return every row of `docs` with the lines of `text` filtered by its bitmap.

    The counts, `n_lines` and `n_dropped`, overwrite columns of the same names. Null or empty text
    counts as one empty line and is unchanged; text with all its lines dropped becomes empty.
    """
    text = col("doc.text")
    keep = col("bitmap.keep")
    joined = docs.alias("doc").join(
        materialize_lookup_table(bitmaps, extra_bytes=48 + 12 * size("keep")).alias(
            "bitmap"
        ),
        expr("doc.doc_id = bitmap.doc_id AND xxhash64(doc.text) = bitmap.text_hash"),
        "left",
    )
    result_columns = {
        "text": when(keep.isNull(), text).otherwise(_kept_text(text, keep))
    }
    if with_counts:
        n_set_bits = aggregate(
            map_values(keep), lit(0), lambda acc, bits: acc + bit_count(bits)
        )
        result_columns["n_lines"] = size(split(coalesce(text, lit("")), "\n")).cast(
            "long"
        )
        result_columns["n_dropped"] = zeroifnull(
            WORD_BITS * size(keep) - n_set_bits
        ).cast("long")
    return joined.select(merge_result_columns("doc", docs.columns, **result_columns))


def _line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    line = col("line")
    is_ascii = length(line) == octet_length(line)
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    normalized = when(is_ascii, lower(line)).otherwise(
        translate(line, uppercase, uppercase.lower())
    )
    return (
        docs.where(col("doc_id").isNotNull())
        .select("doc_id", xxhash64("text").alias("text_hash"), "text")
        .select(
            *_ROW_KEY_COLUMNS, posexplode(split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", btrim(line, lit(WHITE_SPACE)))
        .where(length(line) >= min_length)
        .withColumn("line", normalized)
        .withColumns({name: xxhash64(lit(name), line) for name in _LINE_HASH_COLUMNS})
        .drop("line")
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Find the occurrences to drop in a single pass sorted by hash, document and position.

    A line's owner is its first document in that order. To avoid skew, hot lines have their owner
    and document count precomputed and are salted by document id (`lane`), so that they can be split
    across range partitions.
    """
    hot_lines = _find_hot_lines(occurrences)
    salt = when(col("owner").isNotNull(), col("doc_id"))
    line_window = Window.partitionBy(*_LINE_HASH_COLUMNS, "lane")
    ordered_window = line_window.orderBy(desc("doc_id"))
    return (
        occurrences.join(broadcast(hot_lines), _LINE_HASH_COLUMNS, "left")
        .withColumn("lane", salt)
        .repartitionByRange(*_LINE_HASH_COLUMNS, "lane")
        .sortWithinPartitions(*_LINE_HASH_COLUMNS, "lane", desc("doc_id"), "position")
        .withColumns(
            {
                "owner": coalesce("owner", first("doc_id").over(ordered_window)),
                "rank": dense_rank().over(ordered_window),
            }
        )
        .withColumn("documents", coalesce("documents", F.max("rank").over(line_window)))
        .where((col("documents") >= min_documents) & (col("doc_id") != col("owner")))
    )


def _find_hot_lines(occurrences: DataFrame) -> DataFrame:
    """Return the exact owner and document count of the most frequent lines.

    Selects up to two lines per shuffle partition, so no other line can fill more than about half a
    partition. Sampling is sufficient because the selection affects only partitioning, not results.
    """
    hot_keys = (
        occurrences.sample(0.02, seed=0)
        .groupBy(_LINE_HASH_COLUMNS)
        .count()
        .where(col("count") > 1)
        .orderBy(desc("count"), *_LINE_HASH_COLUMNS)
        .limit(2 * get_shuffle_partitions(occurrences))
    )
    return (
        occurrences.join(broadcast(hot_keys), _LINE_HASH_COLUMNS, "left_semi")
        .groupBy(_LINE_HASH_COLUMNS)
        .agg(
            F.max("doc_id").alias("owner"), count_distinct("doc_id").alias("documents")
        )
    )


def _build_bitmaps(duplicates: DataFrame) -> DataFrame:
    line_mask = expr(f"shiftleft(1L, position % {WORD_BITS})")
    return (
        duplicates.groupBy(
            *_ROW_KEY_COLUMNS, (col("position") / WORD_BITS).cast("int").alias("word")
        )
        .agg(bitwise_not(bit_or(line_mask)).alias("bits"))
        .groupBy(_ROW_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("keep"))
        .withColumn("keep", map_from_entries("keep"))
    )


def _kept_text(text: Column, keep: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        def apply_mask(mask: Column, word_index: Column) -> Column:
            chunk = F.slice(lines, word_index * WORD_BITS + 1, WORD_BITS)
            return F.filter(chunk, lambda _, bit_index: getbit(mask, bit_index) == 1)

        word_indices = sequence(lit(0), (size(lines) / WORD_BITS).cast("int"))
        bitmap = transform(word_indices, lambda index: coalesce(keep[index], lit(-1)))
        return array_join(flatten(transform(bitmap, apply_mask)), "\n")

    # Pass the lines as a lambda argument so the text is split once, not once per bitmap word.
    return transform(array(split(text, "\n")), filter_lines)[0]
