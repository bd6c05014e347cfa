"""Substring deduplication: remove paragraphs and passages that already appear in an earlier document.

Paragraphs are matched with MinHash LSH and verified by exact Jaccard similarity, which also catches edited copies.
Paragraph similarity misses passages that are embedded in a longer paragraph or span several short ones. These are
matched on the MinHash of each sliding window of words and verified window by window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, find_sorted, run_offsets, salts, concat_ranges
from tillhouse.llm.documents import (
    Columns,
    arrow_schema,
    to_record_batch,
    select_texts_with_id,
    flat_map_texts,
    deduplicate_by_id,
)
from tillhouse.llm.linking import (
    Banding,
    SimilarityConfig,
    compute_set_digests,
    find_first_doc_ids,
)
from tillhouse.llm.words import TokenisedTexts, shingle_sets, split_words, window_hashes
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.sources.scratch import (
    Materializer,
    limit_output_files,
    materialize,
    stored_steps,
)

_SPAN = ("doc_id", "start", "end", "first_doc_id")


@dataclass(frozen=True)
class DeduplicationRules:
    """Duplicate criteria: ``min_words`` consecutive matching words, or a similar paragraph at least that long.

    Each line is a paragraph. Two paragraphs are similar if the Jaccard similarity of their shingles is at least
    ``threshold``. MinHash signatures of length ``permutations`` are banded so that the false negative rate at the
    threshold is at most ``miss_rate``. Tokenisation splits on ASCII whitespace and lowercases A-Z.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 80
    miss_rate: float = 0.002


def find_duplicate_spans(
    docs: DataFrame, rules: DeduplicationRules = DeduplicationRules()
) -> DataFrame:
    """Return duplicate spans as ``doc_id``, UTF-8 byte offsets ``start`` and ``end``, and source ``first_doc_id``.

    For each passage or connected component of similar paragraphs, the document with the lowest id keeps all its
    occurrences, so repetition within a single document is not enough to flag a span. A document's spans never
    overlap. Null and empty texts produce no spans. Rows are deduplicated by id, keeping the maximum text, and rows
    with a null id are dropped.
    """
    texts = deduplicate_by_id(select_texts_with_id(docs))
    with stored_steps(docs.sparkSession) as store:
        spans = _find_similar_paragraphs(texts, rules, store).union(
            _find_duplicate_passages(texts, rules, store)
        )
        return limit_output_files(materialize, spans.count())(_merge_overlaps(spans))


def remove_duplicate_spans(
    docs: DataFrame, rules: DeduplicationRules = DeduplicationRules()
) -> DataFrame:
    """Remove :func:`find_duplicate_spans` matches from ``text``, adding ``n_removed_words`` and ``copied_from``.

    Whitespace around a removed span collapses to one newline or space. Texts without duplicates, null texts and rows
    with a null id are unchanged. Rows are deduplicated by id. The two added columns overwrite any of the same name.
    """
    spans = find_duplicate_spans(docs, rules)
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(array("start", "end"))).alias("cuts"),
        sort_array(collect_set("first_doc_id")).alias("sources"),
    )
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    rows = rows.join(broadcast_if_small(spans_by_doc, spans.count()), "doc_id", "left")
    # Send only texts with spans to Python. The inline generator stops downstream filters from re-evaluating the UDF.
    text_to_clean = when(col("cuts").isNotNull(), col("row.text").cast("binary"))
    cleaned = arrow_udf(_remove_spans_batch, "text binary, words long")(
        text_to_clean, "cuts"
    )
    row = (
        col("row")
        .withField("text", coalesce(col("text").cast("string"), "row.text"))
        .withField("n_removed_words", coalesce("words", lit(0)))
        .withField("copied_from", coalesce("sources", array()))
    )
    return (
        rows.select("row", "sources", inline(array(cleaned)))
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_similar_paragraphs(
    texts: DataFrame, rules: DeduplicationRules, store_result: Materializer
) -> DataFrame:
    banding = Banding.tuned(rules.permutations, rules.threshold, rules.miss_rate)

    def hash_paragraphs(documents: list[bytes], rows: pa.RecordBatch) -> Columns:
        words = split_words(documents)
        first_words = words.starts.searchsorted(
            np.flatnonzero(words.data.values == ord("\n"))
        )
        counts = np.diff(first_words, append=len(words.starts))
        first_words = first_words[counts >= rules.min_words]
        counts = counts[counts >= rules.min_words]
        shingles = shingle_sets(
            words.hashes.cut(first_words, counts), rules.shingle_words
        )
        doc_idx, starts, ends = words.locate(first_words, first_words + counts - 1)
        bands = banding.keys(_minhash(shingles, rules.permutations))
        return (
            rows["doc_id"].take(doc_idx),
            starts,
            ends,
            compute_set_digests(shingles),
            bands.to_arrow(),
        )

    with stored_steps(texts.sparkSession) as store:
        paragraphs = store(
            flat_map_texts(
                texts,
                hash_paragraphs,
                "doc_id long, start int, end int, digest binary, bands array<long>",
            )
        )
        num_paragraphs = paragraphs.count()
        similarity_config = SimilarityConfig(rules.shingle_words, rules.threshold)
        spans = paragraphs.withColumns(
            {"id": xxhash64("doc_id", "start"), "sketch": lit(b"")}
        )
        first_doc_ids = find_first_doc_ids(
            spans, texts, similarity_config, limit_output_files(store, num_paragraphs)
        )
        return limit_output_files(store_result, num_paragraphs)(
            lookup(paragraphs, first_doc_ids, ["digest"])
            .filter(_is_after_first_doc())
            .select(*_SPAN)
        )


def _minhash(shingles: Ragged, permutations: int) -> np.ndarray:
    values = (shingles.values >> 32).astype(np.uint32) | 1
    signatures = np.empty((permutations, len(shingles)), np.uint32)
    for signature, multiplier in zip(
        signatures, salts(permutations, seed=2).astype(np.uint32) | 1
    ):
        np.minimum.reduceat(values * multiplier, shingles.offsets[:-1], out=signature)
    return signatures.T


def _find_duplicate_passages(
    texts: DataFrame, rules: DeduplicationRules, store_result: Materializer
) -> DataFrame:
    """Return spans covering exactly the windows of ``min_words`` words that appear in an earlier document.

    Adjacent windows usually share a MinHash (the ``anchor``), so each run of them is stored as a single row. A run
    identical to its anchor's first run is a duplicate in full. Individual windows are compared only where an
    anchor's runs differ, at passage boundaries. Among identical runs, only those in the earliest document (the
    ``holder``) are expanded into windows.
    """

    def extract_runs(documents: list[bytes], rows: pa.RecordBatch) -> Columns:
        runs = _WindowRuns(split_words(documents), rules.min_words)
        doc_idx, starts, ends = runs.locate()
        return (
            rows["doc_id"].take(doc_idx),
            starts,
            ends,
            runs.anchors,
            runs.windows.sums(runs.windows.values),
        )

    digest_aggs = min_by("digest", "doc_id").alias("first_digest"), (
        F.min("digest") != F.max("digest")
    ).alias("varies")
    is_duplicate = _is_after_first_doc() & (col("digest") == col("first_digest"))
    with stored_steps(texts.sparkSession) as store:
        all_runs = store(
            flat_map_texts(
                texts,
                extract_runs,
                "doc_id long, start int, end int, anchor long, digest long",
            )
        )
        num_runs, shared_runs = all_runs.count(), _shared_by_documents(
            all_runs, "anchor", *digest_aggs
        )
        shared_runs = shared_runs.filter(is_duplicate | col("varies")).select(
            *_SPAN, "digest", is_duplicate.alias("copy")
        )
        shared_runs = limit_output_files(store, num_runs)(shared_runs)
        boundary_runs = shared_runs.filter(~col("copy"))
        store_boundary = limit_output_files(store, boundary_runs.count())
        boundary_runs = store_boundary(
            lookup(
                boundary_runs,
                boundary_runs.groupBy("digest").agg(F.min("doc_id").alias("holder")),
                ["digest"],
            )
        )
        canonical_runs = store(
            _extract_run_windows(
                boundary_runs.filter(col("doc_id") == col("holder")),
                texts,
                rules.min_words,
            )
        )
        partial_spans = store_boundary(
            _find_duplicate_spans_in_runs(
                canonical_runs, rules.min_words, store_boundary
            )
        )

        sources = partial_spans.groupBy("digest").agg(
            F.min("first_doc_id").alias("source")
        )
        duplicate_runs = lookup(
            boundary_runs.filter(col("doc_id") > col("holder")),
            sources,
            ["digest"],
            "left",
        )
        duplicate_runs = duplicate_runs.withColumn(
            "first_doc_id", coalesce("source", "holder")
        )
        spans = (
            shared_runs.filter("copy")
            .select(*_SPAN)
            .union(partial_spans.select(*_SPAN))
            .union(duplicate_runs.select(*_SPAN))
        )
        return limit_output_files(store_result, num_runs)(spans)


def _find_duplicate_spans_in_runs(
    runs: DataFrame, window_size: int, store: Materializer
) -> DataFrame:
    """Return the spans within ``runs`` that appear in an earlier document, each with its run's ``digest``.

    Consecutive windows shared with the anchor's first run are merged into one span immediately, so a widely quoted
    passage produces one row per boundary instead of one per window. All other windows are compared individually.
    """
    ddl = "doc_id long, first_doc_id long, digest long, start int, end int, window long, copy boolean"
    schema = arrow_schema(ddl)

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, starts, ends, reference = (
                Ragged.from_arrow(batch[c])
                for c in ("windows", "starts", "ends", "known")
            )
            run_idx, is_later = (
                windows.owners(),
                batch["doc_id"].to_numpy() > batch["first_doc_id"].to_numpy(),
            )
            is_duplicate = is_later[run_idx] & (
                find_sorted(np.sort(reference.values), windows.values) >= 0
            )
            bounds = run_offsets(
                run_idx, np.where(is_duplicate, -1, np.arange(len(is_duplicate)))
            )
            first_idx, last_idx = bounds[:-1], bounds[1:] - 1
            run_cols = (
                batch[name].take(run_idx[first_idx])
                for name in ("doc_id", "first_doc_id", "digest")
            )
            segment_cols = (
                starts.values[first_idx],
                ends.values[last_idx],
                windows.values[first_idx],
                is_duplicate[first_idx],
            )
            yield to_record_batch([*run_cols, *segment_cols], schema)

    # Only repetitive text has runs longer than window_size. The excess windows fall back to individual comparison.
    reference_windows = min_by(F.slice("windows", 1, window_size), "doc_id").alias(
        "known"
    )
    first_runs = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("first_doc_id"), reference_windows
    )
    segments = store(lookup(runs, first_runs, ["anchor"]).mapInArrow(split_runs, ddl))
    duplicate_windows = _shared_by_documents(
        segments.filter(~col("copy")).drop("first_doc_id"), "window"
    ).filter(_is_after_first_doc())
    return (
        segments.filter("copy")
        .select(*_SPAN, "digest")
        .union(duplicate_windows.select(*_SPAN, "digest"))
    )


class _WindowRuns:
    """Hashes of all sliding windows of ``width`` words, grouped into runs of consecutive windows sharing an anchor."""

    def __init__(self, words: TokenisedTexts, width: int):
        self.words, self.width = words, width
        # Trade-off: longer shingles give fewer chance collisions, while shorter ones give longer runs.
        shingle_words = max(2 * width // 5, 1)
        min_hashes = window_hashes(words.hashes.values, shingle_words)
        covered = shingle_words
        while covered < width:
            step = min(covered - shingle_words + 1, width - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        window_starts = concat_ranges(
            words.hashes.offsets[:-1], np.maximum(words.hashes.counts() - width + 1, 0)
        )
        bounds = run_offsets(
            min_hashes[window_starts], words.hashes.owners()[window_starts]
        )
        self.first_words = window_starts[bounds[:-1]]
        self.anchors = min_hashes[self.first_words]
        self.windows = Ragged(
            window_hashes(words.hashes.values, width)[window_starts], bounds
        )

    def locate(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.words.locate(
            self.first_words, self.first_words + self.windows.counts() + self.width - 2
        )


def _extract_run_windows(
    target_runs: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Return one row per run in ``target_runs``, with the hashes, ``starts`` and ``ends`` of its ``windows``."""

    def extract_windows(documents: list[bytes], rows: pa.RecordBatch) -> Columns:
        runs = _WindowRuns(split_words(documents), window_size)
        target_starts = Ragged.from_arrow(rows["starts"])
        doc_idx, starts, _ = runs.locate()
        run_idx = find_sorted(
            doc_idx << 32 | starts, target_starts.owners() << 32 | target_starts.values
        )
        windows = runs.windows.take(run_idx)
        first_words = concat_ranges(runs.first_words[run_idx], windows.counts())
        _, starts, ends = runs.words.locate(first_words, first_words + window_size - 1)
        array_cols = (
            Ragged(values, windows.offsets).to_arrow()
            for values in (windows.values, starts, ends)
        )
        return (
            rows["doc_id"].take(doc_idx[run_idx]),
            runs.anchors[run_idx],
            windows.sums(windows.values),
            *array_cols,
        )

    starts_by_doc = target_runs.groupBy("doc_id").agg(
        collect_list("start").alias("starts")
    )
    target_texts = texts.join(
        broadcast_if_small(starts_by_doc, target_runs.count()), "doc_id"
    )
    ddl = "doc_id long, anchor long, digest long, windows array<long>, starts array<int>, ends array<int>"
    return flat_map_texts(target_texts, extract_windows, ddl)


def _shared_by_documents(rows: DataFrame, key: str, *facts: Column) -> DataFrame:
    """Keep ``rows`` whose ``key`` occurs in multiple documents, adding ``first_doc_id`` and the ``facts`` aggregates."""
    key_stats = rows.groupBy(key).agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        *facts,
    )
    return lookup(
        rows,
        key_stats.filter(col("first_doc_id") < col("last_doc_id")).drop("last_doc_id"),
        [key],
    )


def _is_after_first_doc() -> Column:
    return col("doc_id") > col("first_doc_id")


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening",
            when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
        )
        .withColumn("opening", F.max("opening").over(doc_window))
        .groupBy("doc_id", col("opening").alias("start"))
        .agg(F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
    )


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    cleaned = (
        spans and _remove_spans(text.as_py(), spans)
        for text, spans in zip(texts, cuts.to_pylist())
    )
    return pa.array(
        cleaned, pa.struct({"text": pa.binary(), "words": pa.int64()}), size=len(texts)
    )


def _remove_spans(text: bytes, places: list[list[int]]) -> tuple[bytes, int]:
    """Return ``text`` without the sorted byte ranges in ``places``, and the number of words removed."""
    bounds = [0, *(offset for span in places for offset in span), len(text)]
    parts = []
    prev_end = 0
    for start, end in zip(bounds[::2], bounds[1::2]):
        if (part := text[start:end]).strip():
            trimmed_start = end - len(part.lstrip()) if start else 0
            if parts:
                parts.append(b"\n" if b"\n" in text[prev_end:trimmed_start] else b" ")
            prev_end = start + len(part.rstrip()) if end < len(text) else end
            parts.append(text[trimmed_start:prev_end])
    return b"".join(parts), sum(len(text[start:end].split()) for start, end in places)
