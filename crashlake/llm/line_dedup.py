"""Remove lines that repeat an earlier line of the corpus exactly or within a few edits, with built-in functions only.

Of k + 1 disjoint segments of a line, k edits leave one intact, and move it by no more than the edits on either side
of it. So every line is indexed under its segments, and probes the index with those few substrings of its own that
lines of a fitting length could share with it (Li et al., "Pass-Join", 2011). Only lines that meet another one are
fetched as text and verified.

A line goes as soon as one earlier partner is found, so no pairs are ever written. A bucket crowded by a template
is divided by a second, lossless signature. One that is still large is indexed anew, on the segments of what its
lines do not have in common, as often as that pays. Whatever then remains large is spread over tasks in tiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.binding import let
from crashlake.llm.corpus import select_sanitized_texts
from crashlake.llm.edit_distance import common_prefix_length, within_edit_distance
from crashlake.operators.joins import lookup_join, union_all
from crashlake.sources.scratch import settle

HOT_BUCKET_THRESHOLD = 64
TILE_SIZE = 1024
_WIDTH_STEP = 8
# A bucket is indexed anew if its parts hold at most so many times its pairs. That is a little over 1, because a
# segment of fixed text between two varying fields divides nothing, but is out of the way the next time.
_PAIR_GROWTH = 1.2
_NON_WHITESPACE = r"[^\x20\x09-\x0D]"
# The hash of the text tells apart rows that share an id or have none.
_DOCUMENT_KEY = ("doc_id", "version")
_LINE_KEY = (*_DOCUMENT_KEY, "line_no")


def deduplicate_lines(
    documents: DataFrame,
    edits: int = 2,
    min_length: int = 20,
    crowd: int = HOT_BUCKET_THRESHOLD,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """``doc_id, text, n_lines, n_exact, n_near`` for every row: the remaining text and how many lines went.

    Lines end at ``\\n`` and are ordered by ``doc_id`` (null first), then by position. A line goes if an earlier one,
    in any document, is equal to it, or if both have ``min_length`` characters and lie within ``edits`` edits. Blank
    lines stay. Null text is empty and has no lines. Lines and texts of any length are compared whole. Rows equal in
    id and text are one document and get the same result. ``crowd`` and ``tile`` shape the work, never the result.
    """
    if min_length <= 2 * edits:
        raise ValueError("min_length must be more than twice the number of edits")
    texts = select_sanitized_texts(documents).withColumn("version", F.hash("text"))
    distinct = settle(
        _deduplicate_exact_lines(texts, edits, min_length), "distinct-lines"
    )
    entries = settle(
        _attach_lines_and_split_hot_buckets(
            _find_candidate_keys(distinct, edits), texts, edits, crowd
        ),
        "line-candidates",
    )
    near = settle(
        _find_near_duplicate_lines(
            split_oversized_buckets(entries, edits, tile), edits, tile
        ),
        "near-lines",
    )

    marked = distinct.select(*_LINE_KEY, F.lit(False).alias("near")).unionByName(
        near.withColumn("near", F.lit(True))
    )
    verdicts = marked.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list(F.when(~F.col("near"), F.col("line_no"))).alias("first"),
        F.collect_set(F.when(F.col("near"), F.col("line_no"))).alias("near"),
    )
    first, near = (
        F.coalesce(name, F.array().cast("array<int>")) for name in ("first", "near")
    )

    def rebuild(lines: Column) -> Column:
        blank = F.array_compact(
            F.transform(
                lines, lambda line, number: F.when(~line.rlike(_NON_WHITESPACE), number)
            )
        )
        staying = F.sort_array(F.concat(F.array_except(first, near), blank))
        return F.struct(
            F.array_join(
                F.transform(staying, lambda number: F.get(lines, number)), "\n"
            ).alias("text"),
            F.when(F.col("text") == "", 0)
            .otherwise(F.size(lines))
            .cast("long")
            .alias("n_lines"),
            (F.size(lines) - F.size(blank) - F.size(first))
            .cast("long")
            .alias("n_exact"),
            F.size(near).cast("long").alias("n_near"),
        )

    return lookup_join(texts, verdicts, _DOCUMENT_KEY).select(
        "doc_id", F.inline(F.array(let(_split_lines(), rebuild)))
    )


def split_oversized_buckets(entries: DataFrame, edits: int, tile: int) -> DataFrame:
    """Replace the buckets of ``entries`` (``key, size, line, indexed``) that exceed ``tile`` lines by smaller ones.

    Lines within ``edits`` of each other stay so when they lose their common ends, or the segment that the edits
    left intact. So their rests share a segment again, and every such pair meets in one of the new buckets.
    """
    fits = F.col("size") <= tile
    final, large = [entries.filter(fits)], entries.filter(~fits).drop("size")
    level = settle(
        large.join(_find_candidate_buckets(large), "key"), "large-buckets"
    ).withColumn("rest", F.col("line"))
    while not (large := level.filter(~fits)).isEmpty():
        parts = _index_remainders(large, edits)
        buckets = _find_candidate_buckets(parts, "parent", "parent_size")
        growth = buckets.groupBy("parent").agg(
            F.sum((F.col("size") / F.col("parent_size")) ** 2).alias("growth")
        )
        whole = settle(growth.filter(F.col("growth") > _PAIR_GROWTH), "whole-buckets")
        final += [
            level.filter(fits),
            large.join(whole.withColumnRenamed("parent", "key"), "key", "left_semi"),
        ]
        smaller = buckets.join(whole, "parent", "left_anti").select("key", "size")
        level = settle(
            parts.drop("parent", "parent_size").join(smaller, "key"), "large-buckets"
        )
    return union_all(part.select(entries.columns) for part in (*final, level))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _deduplicate_exact_lines(
    texts: DataFrame, edits: int, min_length: int
) -> DataFrame:
    """The earliest place of every distinct line, with its keys. Digests are shuffled, not lines."""
    lines = texts.select(
        *_DOCUMENT_KEY, F.posexplode(_split_lines()).alias("line_no", "line")
    )
    lines = lines.filter(F.col("line").rlike(_NON_WHITESPACE)).withColumn(
        "length", F.length("line")
    )
    keyed = lines.select(
        F.unhex(F.substring(F.sha2("line", 256), 1, 32)).alias("digest"),
        F.struct(
            *_LINE_KEY,
            _blocking_keys(F.col("line"), F.col("length"), edits, min_length).alias(
                "keys"
            ),
        ).alias("entry"),
    )
    return keyed.groupBy("digest").agg(F.min("entry").alias("entry")).select("entry.*")


def _segment_widths(
    length: Column, edits: int, min_length: int
) -> tuple[Column, Column]:
    """The width of a line's segments, and that of the shortest line whose index it probes, which may be the same."""

    def width_for(size: Column) -> Column:
        width = (size / (edits + 1)).cast("int")
        return F.when(width < 3 * _WIDTH_STEP, width).otherwise(
            width - width % _WIDTH_STEP
        )

    return width_for(length), width_for(F.greatest(length - edits, F.lit(min_length)))


def _segment_probes(edits: int) -> list[tuple[Column, Column]]:
    """Every ``segment`` with each ``shift`` that the edits can give it. The unshifted ones come first."""
    return [
        (F.lit(segment), F.lit(shift))
        for shift in sorted(range(-edits, edits + 1), key=abs)
        for segment in range(edits + 1)
        if abs(shift) <= min(segment, edits - segment)
    ]


def _segment_start(
    length: Column, width: Column, segment: Column, shift: Column, edits: int
) -> Column:
    """The first half of the segments is laid out from the start of the line and the rest from its end."""
    return F.when(2 * segment <= edits, segment * width).otherwise(
        length - (edits + 1 - segment) * width
    ) + (shift + 1)


def _blocking_keys(line: Column, length: Column, edits: int, min_length: int) -> Column:
    """First the ``edits + 1`` keys of the line's segments, then the further keys that it probes."""

    def key(width: Column, segment: Column, shift: Column) -> Column:
        return F.xxhash64(
            width,
            segment,
            line.substr(_segment_start(length, width, segment, shift, edits), width),
        )

    own, shorter = _segment_widths(length, edits, min_length)
    own_keys, shorter_keys = (
        F.array(*(key(width, *probe) for probe in _segment_probes(edits)))
        for width in (own, shorter)
    )
    more = F.when(shorter < own, shorter_keys).otherwise(F.array().cast("array<long>"))
    return F.when(length >= min_length, F.concat(own_keys, more))


def _find_candidate_buckets(entries: DataFrame, *more: str) -> DataFrame:
    """The ``key`` and ``size`` of every bucket in which an indexed line meets another."""
    buckets = entries.groupBy("key", *more).agg(
        F.count("*").alias("size"), F.bool_or("indexed").alias("found")
    )
    return settle(
        buckets.filter(F.col("found") & (F.col("size") > 1)).drop("found"),
        "shared-segments",
    )


def _find_candidate_keys(distinct: DataFrame, edits: int) -> DataFrame:
    """The keys under which a line meets another, with the number of lines there."""
    keys = distinct.select(*_LINE_KEY, F.posexplode("keys").alias("rank", "key"))
    keys = keys.select(*_LINE_KEY, "key", (F.col("rank") <= edits).alias("indexed"))
    return keys.join(_find_candidate_buckets(keys).hint("shuffle_hash"), "key")


def _index_remainders(entries: DataFrame, edits: int) -> DataFrame:
    """Cut the ends that its whole bucket shares off each ``rest``, and file it under its probes, without them."""
    rest, length = F.col("rest"), F.length("rest")
    # What the first and the last text in sorted order start with, all do.
    head, tail = (
        common_prefix_length(F.min(text), F.max(text))
        for text in (rest, F.reverse(rest))
    )
    ends = entries.groupBy("key").agg(
        head.alias("head"), F.least(head + tail, F.min(length)).alias("both")
    )
    trimmed = entries.join(settle(ends, "common-ends"), "key")
    trimmed = trimmed.withColumn(
        "rest", rest.substr(F.col("head") + 1, length - F.col("both"))
    ).drop("head", "both")

    probes = F.array(
        *(
            F.struct(segment.alias("segment"), shift.alias("shift"))
            for segment, shift in _segment_probes(edits)
        )
    )
    widths = F.posexplode(
        F.array_distinct(F.array(*_segment_widths(length, edits, 0)))
    ).alias("narrowed", "width")
    probed = trimmed.select("*", widths).select("*", F.inline(probes))
    width = F.col("width")
    segment = F.col("segment")
    shift = F.col("shift")
    start = _segment_start(length, width, segment, shift, edits)
    filed = {
        "parent": F.col("key"),
        "parent_size": F.col("size"),
        "key": F.xxhash64("key", width, segment, rest.substr(start, width)),
        "rest": F.overlay(rest, F.lit(""), start, width),
        "indexed": F.col("indexed") & (F.col("narrowed") == 0) & (shift == 0),
    }
    return probed.withColumns(filed).drop(
        "size", "narrowed", "width", "segment", "shift"
    )


def _attach_lines_and_split_hot_buckets(
    shared: DataFrame, texts: DataFrame, edits: int, crowd: int
) -> DataFrame:
    """Fetch the text of the lines, and replace the key of a crowded bucket by the keys of its parts.

    Deal the alphabet into 2k + 1 classes. An edit touches two at most, so lines within k edits are equal in the
    characters of at least one class. Lines of such buckets also get a ``sketch``, which spares most verifications.
    """
    by_line = shared.repartition(*_DOCUMENT_KEY).groupBy(*_LINE_KEY)
    by_line = by_line.agg(
        F.collect_list(F.struct("key", "indexed", "size")).alias("keys")
    )
    wanted = by_line.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list(F.struct("line_no", "keys")).alias("wanted")
    )

    def fetch(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda entry: entry.withField("line", F.get(lines, entry["line_no"])),
        )

    def projections(letters: Column) -> Column:
        classes = 2 * edits + 1
        return F.transform(
            F.sequence(F.lit(0), F.lit(classes - 1)),
            lambda kind: F.xxhash64(
                kind,
                F.filter(letters, lambda letter: F.ascii(letter) % classes == kind),
            ),
        )

    def signatures(letters: Column) -> Column:
        return F.array(
            F.struct(
                projections(letters).alias("parts"),
                _bigram_sketch(letters).alias("sketch"),
            )
        )

    lines = lookup_join(texts, wanted.hint("shuffle_hash"), _DOCUMENT_KEY, "inner")
    lines = lines.select(*_DOCUMENT_KEY, F.inline(let(_split_lines(), fetch)))
    signed = F.when(
        F.array_max("keys.size") > crowd, let(F.split("line", ""), signatures)
    )
    entries = lines.select("*", F.inline_outer(signed)).select(
        *_LINE_KEY, "line", "parts", "sketch", F.inline("keys")
    )
    entries = entries.withColumn(
        "part", F.explode_outer(F.when(F.col("size") > crowd, F.col("parts")))
    )
    return entries.select(
        *_LINE_KEY,
        "line",
        "sketch",
        "indexed",
        "size",
        F.xxhash64("key", "part").alias("key"),
    )


def _bigram_sketch(letters: Column) -> Column:
    """A long in which every pair of neighbouring letters has flipped one bit. An edit changes four bits at most."""

    def bit(letter: Column, index: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.hash(letter, F.get(letters, index + 1)),
        )

    return F.aggregate(
        F.transform(letters, bit),
        F.lit(0).cast("long"),
        lambda sketch, flip: sketch.bitwiseXOR(flip),
    )


def _find_near_duplicate_lines(entries: DataFrame, edits: int, tile: int) -> DataFrame:
    """The places of the lines that lie within ``edits`` of an earlier line of one of their buckets."""
    entries = entries.withColumn("tiles", F.ceil(F.col("size") / tile).cast("int"))
    entries = entries.withColumns(
        {"place": F.struct(*_LINE_KEY), "length": F.length("line")}
    ).drop(*_LINE_KEY, "size")

    earlier = entries.withColumn("tile", F.pmod(F.hash("place"), F.col("tiles"))).alias(
        "earlier"
    )
    later = entries.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).alias("later")
    meet = F.expr("earlier.key = later.key AND earlier.tile = later.tile")
    shorter_is_indexed = F.expr(
        "IF(earlier.length <= later.length, earlier.indexed, later.indexed)"
    )
    lengths_fit = F.abs(F.col("earlier.length") - F.col("later.length")) <= edits
    sketches_fit = (
        F.expr("coalesce(bit_count(earlier.sketch ^ later.sketch), 0)") <= 4 * edits
    )
    candidate = (
        sketches_fit
        & lengths_fit
        & shorter_is_indexed
        & (F.col("earlier.place") < F.col("later.place"))
    )
    verified = F.when(
        candidate,
        within_edit_distance(F.col("earlier.line"), F.col("later.line"), edits),
    )
    return later.join(earlier.hint("merge"), meet & verified, "left_semi").select(
        "place.*"
    )
