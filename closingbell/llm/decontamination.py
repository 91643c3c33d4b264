"""Detect and remove benchmark contamination in training documents.

Texts are tokenized into words: runs of letters, digits and non-ASCII characters, with A-Z
lowercased. A window is a word n-gram of a benchmark item, or the entire item if it is shorter.
Items are indexed in a suffix automaton, and each task streams its documents' words through it, so
the corpus is not shuffled.

The automaton is serialized to each task. To bound its size, the benchmark is split into parts of
about `part_bytes`, and the corpus is scanned once per part.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat,
    floor,
    get,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from closingbell.llm.frames import temp_column_names
from closingbell.llm.suffix_automaton import WindowAutomaton
from closingbell.llm.words import (
    TokenizedTexts,
    byte_class,
    apply_text_udf,
    split_words,
)
from closingbell.operators.ranking import add_running_totals
from closingbell.sources.scratch import IterationCheckpointer, stash

WINDOW_WORDS = 10
PART_BYTES = 2 << 20

_WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_SPAN_FIELDS = ("start", "end", "first_word", "end_word")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'`{name}`: int' for name in _SPAN_FIELDS)}>>"
_FINDINGS_SCHEMA = f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"
_FINDINGS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int32()))),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark (`item_id`, `text`).

    - `n_words`: the document's word count; `n_hit`: the number of words in any matched window;
    - `item_ids`: the distinct IDs of the matched items, as sorted strings;
    - `spans`: the matched ranges with overlaps merged, as character offsets (`start`, `end`) and
      word offsets (`first_word`, `end_word`). Offsets are zero-based and end-exclusive.

    Null and empty texts have no words and produce no windows. Items with a null ID still match but
    are omitted from `item_ids`. Duplicate items count once; duplicate documents each keep their
    row. An empty benchmark matches nothing, and an empty corpus returns no rows. Texts are never
    truncated, and output columns overwrite input columns of the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    findings_col, new_col = temp_column_names(documents_df, "found", "more")
    checkpointer = IterationCheckpointer()
    scanned_df = None
    for items in _iter_benchmark_parts(benchmark_df, part_bytes):
        findings = apply_text_udf(
            _BenchmarkMatcher(items, window).scan, _FINDINGS_SCHEMA
        )
        if scanned_df is None:
            scanned_df = documents_df.withColumn(findings_col, findings)
        else:
            # Checkpoint each pass so that no task holds more than one automaton.
            scanned_df = checkpointer.stash(scanned_df).withColumn(new_col, findings)
            scanned_df = scanned_df.withColumn(
                findings_col, _merge_findings(col(findings_col), col(new_col))
            ).drop(new_col)
    spans = col(findings_col)["spans"]
    n_hit = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end_word"] - span["first_word"]
    )
    return scanned_df.withColumns(
        {
            "n_words": col(findings_col)["n_words"],
            "n_hit": n_hit.cast("long"),
            "item_ids": sort_array(col(findings_col)["item_ids"]),
            "spans": spans,
        }
    ).drop(findings_col)


def remove_contamination(scanned_df: DataFrame, max_coverage: float = 0.5) -> DataFrame:
    """Replace each span that `find_contamination` detected in `text` with a newline.

    A document is dropped if its fraction of matched words exceeds `max_coverage`, since the
    remaining text is likely to be about the benchmark too. Texts without matches, including nulls,
    are unchanged.
    """
    text, spans = col("text"), col("spans")
    clean_segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(text)),
        lambda start, end: text.substr(start + 1, end - start),
    )
    cleaned_text = when(col("n_hit") > 0, array_join(clean_segments, "\n")).otherwise(
        text
    )
    filtered_df = scanned_df.filter(col("n_hit") <= max_coverage * col("n_words"))
    return filtered_df.withColumn("text", cleaned_text)


def _iter_benchmark_parts(
    benchmark_df: DataFrame, part_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated benchmark items in parts of at most `part_bytes` plus one item.

    Always yields at least one part, even if the benchmark is empty.
    """
    items_df = benchmark_df.select(
        lit(0).alias("benchmark"),
        col("item_id").cast("string"),
        make_valid_utf8("text").alias("text"),
    )
    items_df = items_df.filter(col("text") != "").distinct()
    size = octet_length("text")
    totals_df = add_running_totals(
        items_df, ["benchmark"], [col("item_id"), col("text")], size
    )
    part = floor((col("running") - size) / part_bytes)
    items_df = stash(totals_df.select("item_id", "text", part.alias("part")))
    for part_id in sorted(
        row.part for row in items_df.select("part").distinct().collect()
    ) or [0]:
        yield items_df.filter(col("part") == part_id).toArrow()


def _merge_findings(left: Column, right: Column) -> Column:
    """Merge the findings of two benchmark parts, combining overlapping spans."""
    spans = concat(left["spans"], right["spans"])
    sorted_bounds = array(
        struct(*(sort_array(spans[name]).alias(name) for name in _SPAN_FIELDS))
    )

    def merge_spans(bounds: Column) -> Column:
        def starts_new_span(i: Column) -> Column:
            return coalesce(
                get(bounds["end"], i - 1) <= get(bounds["start"], i), lit(True)
            )

        def get_bounds(name: str, offset: int) -> Column:
            return F.filter(bounds[name], lambda _, i: starts_new_span(i + offset))

        fields = (
            get_bounds("start", 0),
            get_bounds("end", 1),
            get_bounds("first_word", 0),
            get_bounds("end_word", 1),
        )
        return arrays_zip(*fields).cast(_SPANS_SCHEMA)

    return struct(
        left["n_words"].alias("n_words"),
        transform(sorted_bounds, merge_spans)[0].alias("spans"),
        array_union(left["item_ids"], right["item_ids"]).alias("item_ids"),
    )


class _BenchmarkMatcher:
    """Matches texts against one benchmark part using its vocabulary and suffix automaton."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(
            items["text"].combine_chunks().cast(pa.string()), _WORD_BYTES
        )
        tokens = [
            codes.tolist() for codes in np.split(words.codes, words.borders[1:-1])
        ]
        self._vocabulary = words.vocabulary
        self._shortest = min([window, *filter(None, map(len, tokens))])
        self._automaton = WindowAutomaton(
            list(zip(items["item_id"].to_pylist(), tokens)), window
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched spans and matched item IDs for each text."""
        words = split_words(texts, _WORD_BYTES)
        vocab_ids = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        tokens = vocab_ids[words.codes]
        intervals = [[] for _ in range(len(texts))]
        windows = [set() for _ in range(len(texts))]
        for text_idx, run_start, run_end in self._known_stretches(words, tokens):
            for start, end, window in self._automaton.windows_in(
                tokens[run_start:run_end].tolist()
            ):
                _merge_interval(intervals[text_idx], run_start + start, run_start + end)
                windows[text_idx].add(window)
        items_by_window = self._automaton.items_of
        findings = [
            {
                "n_words": n_words,
                "spans": _ranges_to_spans(words, text_idx, intervals[text_idx]),
                "item_ids": list(
                    set().union(*map(items_by_window.get, windows[text_idx])) - {None}
                ),
            }
            for text_idx, n_words in enumerate(words.counts().tolist())
        ]
        return pa.array(findings, _FINDINGS_ARROW_TYPE)

    def _known_stretches(
        self, words: TokenizedTexts, tokens: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each run of in-vocabulary words long enough to match.

        Out-of-vocabulary words reset the automaton, so skipping them loses no matches.
        """
        is_unknown = tokens < 0
        is_boundary = np.append(is_unknown, False) | np.insert(is_unknown, 0, False)
        is_boundary[words.borders] = True
        bounds = np.flatnonzero(is_boundary)
        candidates = np.flatnonzero(
            (np.diff(bounds) >= self._shortest) & ~is_unknown[bounds[:-1]]
        )
        starts = bounds[candidates]
        ends = bounds[candidates + 1]
        text_indices = np.searchsorted(words.borders, starts, side="right") - 1
        return zip(text_indices.tolist(), starts.tolist(), ends.tolist())


def _merge_interval(intervals: list[tuple[int, int]], start: int, end: int) -> None:
    """Append an interval in place, merging overlaps. No existing interval may end after `end`."""
    while intervals and intervals[-1][1] > start:
        start = min(start, intervals.pop()[0])
    intervals.append((start, end))


def _ranges_to_spans(
    words: TokenizedTexts, text_idx: int, intervals: list[tuple[int, int]]
) -> list[tuple]:
    """Convert chunk-relative word ranges to character and word offsets within one text."""
    spans = []
    byte_pos = words.joined.borders[text_idx]
    char_pos = 0
    for first_word, end_word in intervals:
        start = char_pos + len(
            words.joined.data[byte_pos : words.starts[first_word]].decode()
        )
        byte_pos = words.ends[end_word - 1]
        char_pos = start + len(
            words.joined.data[words.starts[first_word] : byte_pos].decode()
        )
        spans.append(
            (
                start,
                char_pos,
                first_word - words.borders[text_idx],
                end_word - words.borders[text_idx],
            )
        )
    return spans
