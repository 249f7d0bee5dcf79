"""Readers for semicolon-delimited and plain text files, with no trimming, casting or schema inference.

All files are read in parallel splits, including those with line breaks in quoted fields. A quote opens a quoted
field only at the start of the field, and is a literal character elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Override nullValue so only unquoted empty fields are null. By default, Spark reads quoted empty fields as null too.
_CELL_OPTIONS = {"sep": ";", "escape": '"', "nullValue": "\x00null\x00"}
# Fail on a header mismatch between files instead of mapping columns by position.
_FILE_OPTIONS = {
    **_CELL_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "enforceSchema": "false",
}

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^;]*+'
_COMPLETE_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:;{_CELL_PATTERN})*+"
# Parser state at the end of a line: between records, inside a quoted field, or after an invalid closing quote.
_BETWEEN, _INSIDE, _BROKEN = range(3)

_ROW_IN_TASK_MASK = (1 << 33) - 1
_LINES_PER_BATCH = 10_000


class UnclosedQuoteError(ValueError):
    """Raised when a quoted field is never closed, so later record boundaries cannot be determined."""


def position_in_file() -> Column:
    """Return a non-consecutive row ID that increases in file order. Use it directly on a file scan.

    The ID is the byte offset of the row's split plus the row's index in its task. A split has fewer rows than
    bytes, so IDs from different splits never overlap, and no shuffle or counting pass is needed.
    """
    return (
        F.col("_metadata.file_block_start")
        + F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
        + 1
    )


@dataclass(frozen=True)
class FileProfile:
    """Whether a file has data after its header, and whether any line ends inside a quoted field."""

    has_data: bool = False
    multiline: bool = False


def profile_files(spark: SparkSession, paths: Sequence[str]) -> list[FileProfile]:
    """Profile all files in a single parallel scan. File names must be unique."""
    if not paths:
        return []
    line = F.col("value")
    has_unclosed_quote = line.contains('"') & ~line.rlike(
        rf"^{_COMPLETE_RECORD_PATTERN}\z"
    )
    lines_by_file = spark.read.text(list(paths)).groupBy("_metadata.file_name")
    profile_rows = lines_by_file.agg(
        F.count_if(F.trim(line) != "") > 1, F.bool_or(has_unclosed_quote)
    ).collect()
    profiles = {unquote(name): FileProfile(*flags) for name, *flags in profile_rows}
    return [profiles.get(path.rpartition("/")[2], FileProfile()) for path in paths]


def read_delimited(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read delimited data as string columns named by the header, plus ``line_no`` and ``source_file``.

    Set ``multiline`` for a single file with LF or CRLF line endings whose quoted fields may contain line breaks. It
    costs an extra scan and a shuffle, and raises ``UnclosedQuoteError`` if a quoted field is never closed.
    """
    csv_df = spark.read.options(**_FILE_OPTIONS).csv(path)
    if not multiline:
        return csv_df.select(
            position_in_file().alias("line_no"),
            F.col("_metadata.file_name").alias("source_file"),
            "*",
        )
    parsed_df = _read_multiline_records(spark, path).withColumn(
        "cells", F.from_csv("record", csv_df.schema.toDDL(), _CELL_OPTIONS)
    )
    return parsed_df.select(
        "line_no", F.lit(path.rpartition("/")[2]).alias("source_file"), "cells.*"
    )


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file with ``read_delimited``, auto-detecting multiline records."""
    return read_delimited(spark, path, profile_files(spark, [path])[0].multiline)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file into ``line_no`` and ``raw_line`` columns."""
    return spark.read.text(path).select(
        position_in_file().alias("line_no"), F.col("value").alias("raw_line")
    )


def _next_quote_state(state: int, line: str) -> int:
    if state == _BROKEN or '"' not in line:
        return state
    if state == _INSIDE:
        if not re.match(rf'{_QUOTED_CONTENT_PATTERN}(?:"\r?\Z|";|\Z)', line):
            return _BROKEN
        line = f'"{line}'
    return _BETWEEN if re.fullmatch(_COMPLETE_RECORD_PATTERN, line) else _INSIDE


def _group_lines_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[str]]]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    return (
        (split, map(itemgetter(1), split_rows))
        for split, split_rows in groupby(rows, itemgetter(0))
    )


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Reassemble a file's lines into data records, returned as ``line_no`` and ``record``.

    A task cannot know whether its split starts inside a quoted field, so the first pass evaluates both start states.
    Chaining the results resolves each split's actual start state, and the second pass assigns each line to its record.
    """
    text_df = spark.read.text(path, lineSep="\n")
    lines_df = text_df.select(
        F.col("_metadata.file_block_start").alias("split"),
        F.make_valid_utf8("value").alias("line"),
    )

    def compute_transitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, split_lines in _group_lines_by_split(batches):
            states, record_ids = [_BETWEEN, _INSIDE], [0, 0]
            for line_no, line in enumerate(split_lines, start=split + 1):
                for start_state, state in enumerate(states):
                    record_ids[start_state] = (
                        line_no if state == _BETWEEN else record_ids[start_state]
                    )
                    states[start_state] = _next_quote_state(state, line)
            yield pa.record_batch(
                {"split": [split], "states": [states], "records": [record_ids]}
            )

    split_starts, state, record_id = {}, _BETWEEN, 0
    transitions_df = lines_df.mapInArrow(
        compute_transitions, "split long, states array<long>, records array<long>"
    )
    for split, states, record_ids in sorted(transitions_df.collect()):
        split_starts[split] = state, record_id
        state, record_id = states[state], record_ids[state] or record_id
        if state == _BROKEN:
            break
    if state != _BETWEEN:
        raise UnclosedQuoteError(f"{path} has a quoted cell that is never closed")

    def assign_record_ids(
        split: int, split_lines: Iterator[str]
    ) -> Iterator[tuple[int, int, str]]:
        (state, record_id), header_id = split_starts[split], None if split == 0 else -1
        for line_no, line in enumerate(split_lines, start=split + 1):
            record_id = line_no if state == _BETWEEN else record_id
            state = _next_quote_state(state, line)
            header_id = record_id if header_id is None and line.strip() else header_id
            if record_id != header_id:
                yield record_id, line_no, (
                    line.removesuffix("\r") if state == _BETWEEN else line
                )

    def assign_record_ids_in_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, split_lines in _group_lines_by_split(batches):
            for rows in batched(
                assign_record_ids(split, split_lines), _LINES_PER_BATCH
            ):
                yield pa.record_batch(
                    list(map(list, zip(*rows, strict=True))),
                    ["line_no", "place", "line"],
                )

    record_lines_df = lines_df.mapInArrow(
        assign_record_ids_in_batches, "line_no long, place long, line string"
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "line")))["line"], "\n"
    )
    return (
        record_lines_df.groupBy("line_no")
        .agg(record_text.alias("record"))
        .filter(F.trim("record") != "")
    )
