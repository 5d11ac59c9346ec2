"""An exact similarity join for texts at Damerau-Levenshtein distance 1, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    concat,
    concat_ws,
    equal_null,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from smeltery.operators.skew import find_hot_keys, is_hot_key
from smeltery.sources.scratch import materialize

# The number of code points per hash block.
_BLOCK = 64

# Segments per word. A word is shuffled about once per segment, but with fewer segments, more words
# need their deletion variants generated.
_PARTS = 3

# A task sorts up to about one small row for each code point of its words.
_LETTERS_PER_TASK = 400_000


def one_edit_pairs(rows: DataFrame, text: str, within: Sequence[str]) -> DataFrame:
    """Return all row pairs, as structs `a` and `b`, that match on `within` and are one edit apart.

    An edit inserts, deletes or substitutes one code point of `text`, or transposes two adjacent
    ones. Rows must be unique on `within` and `text`; `a` has the smaller text.

    Uses the symmetric delete method: each text is indexed by itself and by every variant with one
    code point deleted. Two texts are one edit apart if and only if they share a variant and

    * one of them had no deletion (an insertion), or
    * both had a deletion at the same position (a substitution), or
    * the same code point was deleted at adjacent positions (a transposition).

    These conditions form the join key, so the join produces only true pairs. Only shared variants
    are joined, as ids and hashes. After the pairs are deduplicated, both texts are joined back and
    their variants compared to verify the match.
    """
    source = materialize(rows, letters=F.sum(F.length(text)))
    entries = source.rows.select(
        xxhash64(struct(*within)).alias("group"), col(text).alias("word")
    )
    deletions = materialize(
        _candidate_deletions(entries, source.figures["letters"] or 0)
    ).rows
    pos, char = col("cut"), col("letter")
    probe_edits = array(
        _edit_label("insert"),
        _edit_label("replace", pos),
        _edit_label("exchange", pos + 1, char),
    )
    index_edits = (
        when(pos == 0, array(_edit_label("insert")))
        .when(col("in_next_part"), array(_edit_label("exchange", pos, char)))
        .otherwise(
            array(_edit_label("replace", pos), _edit_label("exchange", pos, char))
        )
    )

    def prepare_side(deletions: DataFrame, edits: Column, name: str) -> DataFrame:
        side_columns = [col("id").alias(f"{name}_id"), pos.alias(f"{name}_cut")]
        return deletions.select(
            "remainder", explode(edits).alias("edit"), *side_columns
        )

    def select_as_struct(name: str) -> DataFrame:
        return source.rows.select(struct("*").alias(name))

    def group_key(row: Column) -> Column:
        return struct(*[row[name] for name in within])

    def row_id(row: Column) -> Column:
        return _id(xxhash64(group_key(row)), row[text])

    pairs = (
        prepare_side(
            deletions.where((pos > 0) & ~col("in_next_part")), probe_edits, "one"
        )
        .hint("merge")
        .join(prepare_side(deletions, index_edits, "other"), ["remainder", "edit"])
        # Substitutions match in both directions, so keep only one.
        .where((col("one_id") < col("other_id")) | ~col("edit").startswith("replace"))
        .where(col("one_id") != col("other_id"))
        .groupBy(sort_array(array("one_id", "other_id")))
        .agg(
            F.min(struct("one_id", "one_cut", "other_id", "other_cut")).alias("witness")
        )
        .select("witness.*")
    )
    left, right = col("one"), col("other")
    variants = [
        struct(group_key(row), _delete_char_at(row[text], col(pos_col)))
        for row, pos_col in [(left, "one_cut"), (right, "other_cut")]
    ]
    in_order = left[text] < right[text]
    # Both joins use the id as their only join key, so they reuse one shuffle of the source rows.
    return (
        pairs.join(select_as_struct("one"), col("one_id") == row_id(left))
        .join(select_as_struct("other"), col("other_id") == row_id(right))
        .where(equal_null(*variants))
        .select(
            when(in_order, left).otherwise(right).alias("a"),
            when(in_order, right).otherwise(left).alias("b"),
        )
    )


def _candidate_deletions(entries: DataFrame, letters: int) -> DataFrame:
    """Return deletion variants that another entry may share. Hash collisions only add candidates.

    An edit falls within one segment of a word and leaves the surrounding text, its anchor,
    unchanged. Words are therefore partitioned by anchor, and each task generates a segment's
    variants locally, only if another word has the same anchor. For hot anchors, the individual
    variants are shuffled instead.

    `letters` is the total length of all words.
    """
    segments = _explode_segments(entries)
    anchor = xxhash64(
        "group", F.left("word", "head"), F.right("word", _suffix_length())
    )
    hashes = {"anchor": anchor, "id": _id(col("group"), col("word"))}
    anchored = segments.withColumns(hashes)
    # An anchor's cost depends on its number of deletion positions, not its number of words.
    positions = anchored.select("anchor", explode(sequence(lit(0), _segment_length())))
    hot_anchors = find_hot_keys(positions, ["anchor"])
    is_hot = is_hot_key(["anchor"], hot_anchors)

    # Adaptive query execution would size tasks by the words, which are smaller than their variants.
    num_tasks = max(
        entries.sparkSession.sparkContext.defaultParallelism,
        letters // _LETTERS_PER_TASK,
    )
    # Hashes don't compress, so drop them before the shuffle and recompute them afterwards.
    shuffled = (
        anchored.where(~is_hot)
        .drop(*hashes)
        .repartition(num_tasks, anchor)
        .withColumns(hashes)
    )
    deletions = _filter_shared_keys(
        _hash_deletion_variants(_filter_shared_keys(shuffled, "anchor")),
        "remainder",
        "anchor",
    )
    if hot_anchors:
        deletions = deletions.union(
            _filter_shared_keys(
                _hash_deletion_variants(anchored.where(is_hot)), "remainder"
            )
        )
    return deletions.drop("anchor")


def _explode_segments(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per segment, with its start offset in code points as `head`.

    Segments start `step` apart and overlap, so any transposition lies entirely within one segment.
    If words one code point longer use a larger step, the word also uses that step to match them.
    """
    length, step = F.length("word"), col("step")
    steps = sequence(*[(n / _PARTS).cast("int") for n in (length - 1, length)])
    offsets = sequence(lit(0), (_PARTS - 1) * step, greatest(step, lit(1)))
    return entries.withColumn("step", explode(steps)).withColumn(
        "head", explode(offsets)
    )


def _suffix_length() -> Column:
    """Return the number of code points after a segment."""
    return (_PARTS - 1) * col("step") - col("head")


def _segment_length() -> Column:
    return F.length("word") - (_PARTS - 1) * col("step")


def _filter_shared_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose keys are shared by at least two distinct `id` values."""
    window = Window.partitionBy(*keys)
    return (
        rows.withColumn(
            "is_shared", F.min("id").over(window) != F.max("id").over(window)
        )
        .where("is_shared")
        .drop("is_shared")
    )


def _hash_deletion_variants(segments: DataFrame) -> DataFrame:
    """Return one row per deletion variant of each segment, keeping its `id` and `anchor`.

    `cut` is the deletion position (0 for no deletion), `letter` is the deleted code point, and
    `remainder` is the variant's hash.

    Hashing each variant in full would be quadratic in the segment length, so the hash is an XOR of
    block hashes. A deletion anywhere in a block leaves earlier blocks unchanged and shifts later
    ones by one, so only the affected block is rehashed for each deletion.
    """
    segment, block, block_text, pos = map(col, ["part", "block", "piece", "place"])
    before = F.slice("own", 1, block)
    after = F.slice("shifted", block + 2, size("own"))
    outer_hash = aggregate(
        concat(before, after), col("anchor"), lambda acc, x: acc.bitwiseXOR(x)
    )
    hashes = {
        "own": _hash_blocks(segment),
        "shifted": _hash_blocks(substr(segment, lit(2))),
    }
    # An extra block past the end has nothing to delete, so it represents the unmodified word.
    # It is the only block needed when a word uses the step of longer words.
    first_block = when(_segment_length() == col("step"), size("own")).otherwise(0)
    blocks = (
        segments.withColumn("part", substr("word", col("head") + 1, _segment_length()))
        .withColumns(hashes)
        .withColumn("block", explode_outer(sequence(first_block, size("own"))))
        .withColumn("piece", substr(segment, block * _BLOCK + 1, lit(_BLOCK + 1)))
        .select(
            "id",
            "anchor",
            "step",
            "head",
            block,
            block_text,
            outer_hash.alias("around"),
        )
    )
    positions = sequence(
        *[least(F.length(block_text), lit(bound)) for bound in (1, _BLOCK)]
    )
    word_pos = when(pos > 0, col("head") + block * _BLOCK + pos).otherwise(0)
    variant_hash = col("around").bitwiseXOR(
        _hash_block(_delete_char_at(block_text, pos), block)
    )
    # Keep only the first deletion that overlaps the next segment: it may complete a transposition.
    overlap = when(
        _suffix_length() > 0, word_pos - col("head") - col("step")
    ).otherwise(0)
    return (
        blocks.withColumn("place", explode_outer(positions))
        .where(overlap <= 1)
        .select(
            "id",
            "anchor",
            word_pos.alias("cut"),
            (overlap == 1).alias("in_next_part"),
            block_text.substr(pos, lit(1)).alias("letter"),
            variant_hash.alias("remainder"),
        )
    )


def _id(group: Column, word: Column) -> Column:
    return xxhash64(group, word)


def _hash_blocks(text: Column) -> Column:
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK}}}"), 0)
    blocks = when(octet_length(text) <= _BLOCK, array(text)).otherwise(chunks)
    return transform(array_remove(blocks, ""), _hash_block)


def _hash_block(text: Column, number: Column) -> Column:
    return when(text != "", xxhash64(number, text)).otherwise(0)


def _delete_char_at(text: Column, pos: Column) -> Column:
    """Delete the code point at 1-based position `pos`. Position 0 leaves the text unchanged."""
    return concat(F.left(text, pos - 1), substr(text, pos + 1))


def _edit_label(kind: str, *details: Column) -> Column:
    return concat_ws(":", lit(kind), *details)
