"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks.

If two texts are within k edits and the shorter is split into k + 1 segments, one segment appears
unchanged, at nearly the same position, in the longer (Li et al., "Pass-Join", 2011). Removing that
segment from both leaves remainders that are again within k edits. Hot buckets are therefore split
by segment, and any that remain hot are split recursively by the segments of the remainders.

Every text gets two entries: one as the shorter side of a pair, and one as the longer side.

Within a bucket, pairs are prefiltered by a 64-bit mask of their texts' bigrams. An edit removes at
most two bigrams, so pairs whose masks differ by more are rejected without computing edit distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_count,
    bitwise_not,
    bool_or,
    call_function,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from horma.operators.rows import union_by_name
from horma.runtime import settle, settle_as_table

# A bucket is split if it has more than this many candidate pairs per entry. Prefiltering a pair
# takes a few instructions, whereas a split shuffles every text more than a dozen times.
HOT_BUCKET_THRESHOLD = 4_000


def find_similar_pairs(
    texts: DataFrame, max_edits: int, hot_threshold: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Find pairs of texts in the same block that are within `max_edits` edits.

    Expects distinct (`block`, `text`) rows. Each pair of different texts is returned once, as
    `block`, `text`, `other` and `distance`.
    """
    entries = texts.withColumn("mask", _bigram_mask(col("text"))).select(
        "block",
        "text",
        "mask",
        xxhash64("block").alias("bucket"),
        col("text").alias("rest"),
        explode(lit([False, True])).alias("is_longer"),
    )
    matches = []
    while True:
        buckets = settle_as_table(_shared_buckets(entries, max_edits, hot_threshold))
        entries = settle(entries.join(buckets, "bucket"))
        matches.append(
            _compare_within_buckets(entries.where(~col("crowded")), max_edits)
        )
        if buckets.where("crowded").isEmpty():
            return union_by_name(matches).distinct()
        entries = _bucket_by_segment(
            _strip_common_affixes(entries.where("crowded")), max_edits
        )


def _shared_buckets(entries: DataFrame, max_edits: int, threshold: int) -> DataFrame:
    """Return the buckets that pair different texts, flagging hot ones as `crowded`.

    Remainders too short to split are all within `max_edits` of each other, so their bucket is
    never flagged.
    """
    is_shorter = ~col("is_longer")
    longer = count_if("is_longer").cast("double")
    shorter = count_if(is_shorter)
    can_split = bool_or(is_shorter & (F.length("rest") > max_edits))
    text_hash = xxhash64("text")
    return (
        entries.groupBy("bucket")
        .agg(
            ((longer * shorter > 0) & (F.min(text_hash) < F.max(text_hash))).alias(
                "shared"
            ),
            (can_split & (longer * shorter > threshold * (longer + shorter))).alias(
                "crowded"
            ),
        )
        .where("shared")
        .drop("shared")
    )


def _bigram_mask(text: Column) -> Column:
    """Hash each bigram to a bit in a 64-bit mask, treating the end of the text as a character."""

    def set_bigram_bit(mask: Column, start: Column) -> Column:
        bit = F.hash(substring(text, start, 2)).bitwiseAND(63)
        return mask.bitwiseOR(call_function("shiftleft", lit(1).cast("bigint"), bit))

    starts = sequence(lit(1), greatest(F.length(text), lit(1)))
    return aggregate(starts, lit(0).cast("bigint"), set_bigram_bit)


def _compare_within_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    def passes_prefilter(mask: str, other_mask: str) -> Column:
        return bit_count(col(mask).bitwiseAND(bitwise_not(other_mask))) <= 2 * max_edits

    shorter = entries.where(~col("is_longer")).select("bucket", "block", "text", "mask")
    longer = entries.where("is_longer").select(
        "bucket", "block", col("text").alias("other"), col("mask").alias("other_mask")
    )
    is_candidate = passes_prefilter("mask", "other_mask") & passes_prefilter(
        "other_mask", "mask"
    )
    len_gap = F.length("other") - F.length("text")
    is_ordered = len_gap.between(1, max_edits) | (
        (len_gap == 0) & (col("text") < col("other"))
    )
    distance = when(is_candidate & is_ordered, levenshtein("text", "other", max_edits))
    return (
        shorter.join(longer, ["bucket", "block"])
        .select("block", "text", "other", distance.alias("distance"))
        .where(col("distance") > 0)
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which can't distinguish its entries."""
    rest = col("rest")
    bounds = entries.groupBy("bucket").agg(
        array(F.min(rest), F.max(rest)).alias("forward"),
        array(F.min(reverse(rest)), F.max(reverse(rest))).alias("backward"),
        F.min(F.length(rest)).alias("shortest"),
    )
    affix_lengths = bounds.withColumn("head", _common_prefix_length("forward")).select(
        "bucket",
        "head",
        least(_common_prefix_length("backward"), col("shortest") - col("head")).alias(
            "tail"
        ),
    )
    stripped = substring(
        rest, col("head") + 1, F.length(rest) - col("head") - col("tail")
    )
    return entries.join(settle_as_table(affix_lengths), "bucket").withColumn(
        "rest", stripped
    )


def _common_prefix_length(pair_col: str) -> Column:
    """Return the common prefix length of the two strings in an array column."""
    left, right = (split(col(pair_col)[i], "") for i in (0, 1))
    equal = array_append(
        zip_with(left, right, lambda a, b: a.eqNullSafe(b) & (a != "")), False
    )
    return (array_position(equal, False) - 1).cast("int")


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to a bucket for every segment it could share with a matching text."""
    num_segments = max_edits + 1
    index_cuts = [(0, segment, 0) for segment in range(num_segments)]
    # A match is up to k characters shorter; the edits before and after a segment bound its shift.
    probe_cuts = [
        (shorter_by, segment, shift)
        for shorter_by in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(shorter_by - shift) <= max_edits - segment
    ]
    cuts = when(col("is_longer"), _cuts_to_array(probe_cuts)).otherwise(
        _cuts_to_array(index_cuts)
    )

    rest = col("rest")
    length = F.length(rest) - col("shorter_by")
    start = (col("segment") * length / num_segments).cast("int") + col("shift")
    end = ((col("segment") + 1) * length / num_segments).cast("int") + col("shift")
    segment_text = substring(rest, start + 1, end - start)
    return (
        entries.select("*", inline(cuts))
        .where((length >= 0) & (start >= 0) & (end <= F.length(rest)))
        .select(
            "block",
            "text",
            "mask",
            xxhash64("bucket", length, "segment", segment_text).alias("bucket"),
            concat(F.left(rest, start), substr(rest, end + 1)).alias("rest"),
            "is_longer",
        )
    )


def _cuts_to_array(cuts: list[tuple[int, int, int]]) -> Column:
    structs = array(*[struct(*map(lit, cut)) for cut in cuts])
    return structs.cast("array<struct<shorter_by: int, segment: int, shift: int>>")
