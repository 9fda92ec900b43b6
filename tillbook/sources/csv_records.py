"""Parallel reader for CSV files of any size, with support for multiline fields.

Spark splits files into line-aligned byte ranges. A line break ends a record if and only if an
even number of quotes precede it. The first pass therefore counts the quotes in each range, and
the second joins lines into records. Only fragments of records that span ranges are shuffled.
"""

import csv
import sys
from collections.abc import Collection, Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy
import pyarrow
from pyarrow import compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.columns import derive, to_aliased_columns
from tillbook.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches an RFC 4180 field. All quantifiers are possessive, so matching takes linear time.
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'

# An unclosed quote would consume the rest of the file, so records above this size are not merged.
_MAX_RECORD_BYTES = 256 << 20

_RANGE_STATS_SCHEMA = "file long, start long, name string, quotes long, opening string"
# ``opens`` is null for a complete record, true for a first fragment and false for later fragments.
_FRAGMENT_SCHEMA = (
    "file long, start long, file_name string, header int, opens boolean, text binary"
)


class CsvRecords(NamedTuple):
    """``rows`` is ``(file_name, header, record)``, where ``header`` is an index into ``headers``."""

    rows: DataFrame
    headers: list[tuple[str, ...]]
    header_of_file: dict[str, int]


def build_split_fields_expr(record: str) -> str:
    """Build SQL that splits a record into still-quoted fields; null on a stray or unclosed quote."""
    fields_expr = f"regexp_extract_all({record} || ',', r'({FIELD_PATTERN}),', 1)"
    return rf"if({record} RLIKE r'^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z', {fields_expr}, NULL)"


def build_unquote_expr(field: str, keep_empty: bool = False) -> str:
    """Build SQL that unquotes a field. Empty fields are null unless quoted and ``keep_empty`` is set."""
    unquoted_expr = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return f"""CASE
        WHEN {field} = '' OR {field} = '""' AND NOT {keep_empty} THEN NULL
        WHEN startswith({field}, '"') THEN {unquoted_expr}
        ELSE {field}
    END"""


def _iter_byte_ranges(batches: Iterator[pyarrow.RecordBatch]):
    """Yield the ``(file, start, file_name)`` key and line chunks of each byte range in a task."""

    def iter_chunks():
        for batch in batches:
            keys = numpy.stack([batch["file"], batch["start"]])
            boundaries = (
                numpy.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            )
            for low, high in pairwise([0, *boundaries, len(batch)]):
                file_name = unquote(batch["file_name"][low].as_py())
                yield (*keys[:, low].tolist(), file_name), batch["line"][low:high]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )


def _count_quotes(lines: pyarrow.Array) -> numpy.ndarray:
    return compute.count_substring(lines, '"').to_numpy()


def _find_first_non_empty_line(lines: pyarrow.Array) -> int | None:
    return next(
        (index for index, line in enumerate(lines) if line.as_py().strip(b"\r")), None
    )


def _scan_range_stats(
    batches: Iterator[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    column_names = ["file", "start", "file_name", "quotes", "opening"]
    for key, chunks in _iter_byte_ranges(batches):
        quote_count, first_line = 0, ""
        for lines in chunks:
            quote_count += int(_count_quotes(lines).sum())
            if (
                not first_line
                and (index := _find_first_non_empty_line(lines)) is not None
            ):
                first_line = lines[index].as_py().decode(errors="replace")
        yield pyarrow.record_batch(
            [[value] for value in (*key, quote_count, first_line)], column_names
        )


def _skip_header(chunks: Iterator[pyarrow.Array]) -> Iterator[pyarrow.Array]:
    for lines in chunks:
        if (index := _find_first_non_empty_line(lines)) is not None:
            yield lines[index + 1 :]
            yield from chunks


def _join_multiline_records(chunks: Iterator[pyarrow.Array], is_continuation: bool):
    """Yield ``(opens, texts)`` for a byte range. ``is_continuation`` means it starts inside quotes."""

    def join_lines(offsets, lines: pyarrow.Array) -> pyarrow.Array:
        line_feed = pyarrow.scalar(b"\n", lines.type)
        return compute.binary_join(
            pyarrow.ListArray.from_arrays(offsets, lines), line_feed
        )

    pending_lines = []
    for chunk in chunks:
        lines = (
            pyarrow.concat_arrays([pending_lines, chunk])
            if len(pending_lines)
            else chunk
        )
        is_record_end = (_count_quotes(lines).cumsum() + is_continuation) % 2 == 0
        offsets = numpy.append(0, numpy.flatnonzero(is_record_end) + 1)
        texts = join_lines(offsets, lines)
        pending_lines = lines[offsets[-1] :]
        if is_continuation and len(texts):
            yield False, texts[:1]
            texts, is_continuation = texts[1:], False
        yield None, texts
    if len(pending_lines):
        yield not is_continuation, join_lines([0, len(pending_lines)], pending_lines)


def _read_fragments(
    batches: Iterator[pyarrow.RecordBatch],
    heads: Mapping[int, tuple[int, int]],
    inside_quotes: Collection[tuple[int, int]],
) -> Iterator[pyarrow.RecordBatch]:
    column_names = ["file", "start", "file_name", "header", "opens", "text"]
    for (file_id, start, file_name), chunks in _iter_byte_ranges(batches):
        header_range_start, header_index = heads.get(file_id, (start, None))
        data_chunks = _skip_header(chunks) if start == header_range_start else chunks
        for opens_record, texts in _join_multiline_records(
            data_chunks, (file_id, start) in inside_quotes
        ):
            typed_scalars = pyarrow.scalar(header_index, "int32"), pyarrow.scalar(
                opens_record, "bool"
            )
            constant_columns = (
                pyarrow.repeat(value, len(texts))
                for value in (file_id, start, file_name, *typed_scalars)
            )
            yield pyarrow.record_batch([*constant_columns, texts], column_names)


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span byte ranges. The windows see at most two fragments per range."""
    record_number_expr = (
        "count_if(opens) OVER (PARTITION BY file ORDER BY start, opens)"
    )
    numbered_df = derive(fragments_df, number=record_number_expr)
    record_size_expr = "sum(octet_length(text)) OVER (PARTITION BY file, number)"
    keyed_df = derive(
        numbered_df, apart=f"if({record_size_expr} > {_MAX_RECORD_BYTES}, start, NULL)"
    )
    merged_text_expr = "array_join(sort_array(collect_list(struct(start, string(text) AS text))).text, '\\n')"
    return keyed_df.groupBy("file", "number", "apart", "file_name", "header").agg(
        *to_aliased_columns(text=f"CAST({merged_text_expr} AS binary)")
    )


def _parse_header(line: str) -> tuple[str, ...]:
    try:
        return tuple(next(csv.reader([line.strip("\r")])))
    except csv.Error:
        return ()


def read_records(spark: SparkSession, path: str, pattern: str = "*") -> CsvRecords:
    """Read the data records from a file, or from the files in a folder that match a glob pattern.

    The first non-empty line of each file is its header. Empty lines between records are skipped.
    """
    lines_df = spark.read.text(
        str(path), lineSep="\n", pathGlobFilter=pattern
    ).selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_name",
        "CAST(value AS binary) AS line",
    )
    running_window = "OVER (PARTITION BY file ORDER BY start)"
    ranges_df = derive(
        lines_df.mapInArrow(_scan_range_stats, _RANGE_STATS_SCHEMA),
        inside=f"(sum(quotes) {running_window} - quotes) % 2 = 1",
        opening=f"if(count_if(opening != '') {running_window} = 1, opening, '')",
    )
    # Safe to collect: at most one row per byte range, and the planner already lists every range.
    range_stats = ranges_df.filter("inside OR opening != ''").collect()
    header_by_range = {
        row: _parse_header(row.opening) for row in range_stats if row.opening
    }
    header_indices = {
        header: index
        for index, header in enumerate(sorted(set(header_by_range.values())))
    }
    header_info = {
        row.file: (row.start, header_indices[header])
        for row, header in header_by_range.items()
    }
    continuation_ranges = {(row.file, row.start) for row in range_stats if row.inside}

    texts_df = lines_df.mapInArrow(
        partial(_read_fragments, heads=header_info, inside_quotes=continuation_ranges),
        _FRAGMENT_SCHEMA,
    )
    if continuation_ranges:
        fragments_df = materialize(texts_df)
        merged_df = _merge_fragments(fragments_df.filter("opens IS NOT NULL"))
        texts_df = fragments_df.filter("opens IS NULL").unionByName(
            merged_df, allowMissingColumns=True
        )
    strip_cr_expr = (
        "if(endswith(text, X'0D'), substring(text, 1, length(text) - 1), text)"
    )
    records_df = texts_df.selectExpr(
        "file_name", "header", f"string({strip_cr_expr}) AS record"
    )
    header_index_by_file = {
        row.name: header_indices[header] for row, header in header_by_range.items()
    }
    return CsvRecords(
        records_df.filter("record != ''"), list(header_indices), header_index_by_file
    )
