"""Licence notices in documents, by winnowed fingerprints and banded alignment.

Template texts are cut into three-word runs; of every few neighbouring runs the
smallest hash is kept, in an inverted index from hash to template and position.
Runs of a document found there point to a template and a place; a banded
alignment of both word sequences then tells how much of the template is there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.llm.batches import text_slices
from exchange_analytics.llm.license_texts import TEMPLATES
from exchange_analytics.llm.word_hashes import hash_spans, shingle_hashes, word_hashes, word_spans

RUN_WORDS = 3
WINNOW = 2
BAND = 12
LEAST_COVERAGE = 0.8


class TemplateIndex:
    """Inverted index from the winnowed runs of the templates to their positions."""

    def __init__(self, templates: Mapping[str, list[str]]):
        self.names = [name for name, texts in templates.items() for _ in texts]
        texts = pa.array([text for texts in templates.values() for text in texts], pa.string())
        words, offsets = word_hashes(texts)
        runs, at = shingle_hashes(words, offsets, RUN_WORDS)
        self.words = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template, (start, stop) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            own = runs[start:stop]
            kept = {i + int(np.argmin(own[i : i + WINNOW])) for i in range(max(len(own) - WINNOW + 1, min(len(own), 1)))}
            for i in sorted(kept):
                self.places[int(own[i])].append((template, i))
        self.keys = np.array(sorted(self.places), np.uint64)

    def hits(self, runs: np.ndarray) -> np.ndarray:
        """Positions of the runs that the index holds."""
        if not len(self.keys):
            return np.empty(0, np.int64)
        near = np.minimum(np.searchsorted(self.keys, runs), len(self.keys) - 1)
        return np.flatnonzero(self.keys[near] == runs)


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most template words matched in order near a diagonal, and the span of words they lie in.

    Template word ``i`` is held against words ``i + shift - band`` to
    ``i + shift + band``. The span is end-exclusive.
    """
    # Best (matches, -start, end) of alignments that end at each place of the band.
    width = 2 * band + 1
    best = [(0, 0, 0)] * (width + 1)
    n, texts = len(words), words.tolist()
    for i, word in enumerate(template.tolist()):
        row, before = [], (0, 0, 0)
        for k in range(width):
            j = i + shift - band + k
            # Skip a template word, or a word of the text.
            value = max(best[k + 1], before)
            if 0 <= j < n and texts[j] == word:
                matches, start, _ = best[k]
                value = max(value, (matches + 1, start if matches else -j, j + 1))
            row.append(value)
            before = value
        best = [*row, (0, 0, 0)]
    matches, start, end = max(best)
    return matches, -start, end


def _candidates(hits: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """One ``(template, shift)`` per group of hits on neighbouring diagonals."""
    last = None
    for template, shift in sorted({(template, word - place) for template, place, word in hits}):
        if last is None or template != last[0] or shift - last[1] > BAND:
            last = template, shift
            yield last


FOUND = "doc_id long, license string, coverage double, start_char long, end_char long, words long"


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, list[str]] = TEMPLATES,
    least_coverage: float = LEAST_COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, license, coverage, start_char, end_char, words)`` per notice found.

    ``coverage`` is the share of the template's words matched in order; the span
    is in code points, its end exclusive. Where spans overlap, the one with more
    matched words counts. Null, empty and unlicensed texts give no rows; repeated
    rows give theirs each.
    """
    index = TemplateIndex(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            raw, text_at, start, end, offsets = word_spans(batch.column("text"))
            words = hash_spans(raw, start, end)
            runs, run_at = shingle_hashes(words, offsets, RUN_WORDS)
            by_text = defaultdict(list)
            places = index.hits(runs)
            for place, text in zip(places.tolist(), (np.searchsorted(run_at, places, side="right") - 1).tolist()):
                by_text[text] += [(*known, place - int(run_at[text])) for known in index.places[int(runs[place])]]
            rows = []
            for text, hits in by_text.items():
                own = words[offsets[text] : offsets[text + 1]]
                found = []
                for template, shift in _candidates(hits):
                    wanted = index.words[template]
                    low = max(shift - BAND, 0)
                    matches, first, last = align(wanted, own[low : shift + len(wanted) + 2 * BAND], shift - low)
                    if matches >= least_coverage * len(wanted):
                        found.append((-matches, -matches / len(wanted), low + first, low + last, template))
                taken = []
                for matches, coverage, first, last, template in sorted(found):
                    if all(last <= a or first >= b for a, b in taken):
                        taken.append((first, last))
                        spans = start[offsets[text] + first], end[offsets[text] + last - 1]
                        chars = [len(raw[text_at[text] : s].tobytes().decode()) for s in spans]
                        rows.append((batch.column("id")[text].as_py(), index.names[template], -coverage, *chars, -matches))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
            names = [field.split()[0] for field in FOUND.split(", ")]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(scan, FOUND)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all ``documents`` texts."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
