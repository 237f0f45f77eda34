"""License notices in texts: an index of fingerprints, then alignment.

Every template is cut into word n-grams, of whose hashes winnowing keeps the
least of each window. A text is winnowed alike; fingerprints found in the
inverted index name a template and where in the text it would begin. Only there
are text and template aligned, within a band that leaves room for inserted and
missing words, which gives the share of the template that is matched and where. A
match counts only if it holds the phrases that tell the license from others.

Of equal notices each has its place; repeated rows are each reported. Texts are
read whole whatever their length.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.license_texts import TELLING, TEMPLATES
from eventide.llm.texts import documents

WORDS = re.compile(r"\w+")
MATCHES = "doc_id long, license string, start int, end int, matched_words int, coverage double"


@dataclass(frozen=True)
class Scan:
    gram_words: int = 3
    #: Windows of so many n-grams keep one fingerprint: any shared passage of
    #: ``gram_words + window - 1`` words shares one.
    window: int = 2
    #: Words by which text and template may shift against each other.
    band: int = 6
    min_coverage: float = 0.8


def gram_hashes(words: list[str], n: int) -> np.ndarray:
    hashes = np.fromiter((zlib.crc32(word.encode("utf-8", "replace")) for word in words), dtype=np.uint64, count=len(words))
    grams = np.zeros(max(len(words) - n + 1, 0), dtype=np.uint64)
    for i in range(n):
        grams = (grams + hashes[i : i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
    return grams ^ (grams >> np.uint64(29))


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the least hash of some window."""
    if len(grams) <= window:
        return np.flatnonzero(grams == grams.min()) if len(grams) else np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(grams, window).min(axis=1)
    picked = np.zeros(len(grams), dtype=bool)
    for i in range(window):
        picked[i : i + len(least)] |= grams[i : i + len(least)] == least
    return np.flatnonzero(picked)


def in_line(words: list[str | None]) -> str:
    """Words as a text in which phrases can be sought; None is no word."""
    return f" {' '.join(word or '.' for word in words)} "


class TemplateIndex:
    """Fingerprints of the templates: hash to (template, position)."""

    def __init__(self, templates: Mapping[str, str], scan: Scan, telling: Mapping[str, list[str]] = TELLING) -> None:
        self.words = {name: WORDS.findall(text.lower()) for name, text in templates.items()}
        self.telling = {name: [in_line(WORDS.findall(phrase.lower())) for phrase in telling.get(name, [])] for name in templates}
        self.places: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.words.items():
            grams = gram_hashes(words, scan.gram_words)
            for at in winnow(grams, scan.window).tolist():
                self.places[int(grams[at])].append((name, at))
        self.hashes = np.array(sorted(self.places), dtype=np.uint64)


def align(template: list[str], text: list[str | None], shift: int, band: int) -> tuple[int, int, int]:
    """Most template words matched in order by text words no more than ``band``
    off the diagonal ``shift``: their number and the shortest span of text that
    holds so many. No match reaches across a word that is None."""
    nothing = (0, 0)
    best: dict[int, tuple[int, int]] = {}  # by text position: matched, the span's start
    top = (0, 0, 0)  # matched, minus the span's length, minus its start
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int]] = {}
        low, high = max(0, shift + i - band), min(len(text), shift + i + band + 1)
        for j in range(low, high):
            if text[j] is None:
                continue
            found = max(best.get(j, nothing), row.get(j - 1, nothing))
            if text[j] == word:
                matched, start = best.get(j - 1, nothing)
                start = start if matched else j
                found = max(found, (matched + 1, start))
                top = max(top, (matched + 1, start - j - 1, -start))
            row[j] = found
        best = row
    matched, length, start = top
    return matched, -start, -start - length


def candidate_places(words: list[str], index: TemplateIndex, scan: Scan) -> dict[str, set[int]]:
    """By template, where in the text it would begin to match a shared fingerprint."""
    grams = gram_hashes(words, scan.gram_words)
    picked = winnow(grams, scan.window)
    shifts = defaultdict(set)
    for at in picked[np.isin(grams[picked], index.hashes)].tolist():
        for name, place in index.places[int(grams[at])]:
            shifts[name].add(at - place)
    return shifts


def scan_text(text: str, index: TemplateIndex, scan: Scan) -> list[tuple[str, int, int, int, float]]:
    """``(license, start, end, matched words, coverage)`` by place in the text.
    Of overlapping matches the one with most words counts, less for a template
    matched in part or spread over other words; the others are then looked for
    in the words that are left, so that a notice never hides its neighbour."""
    words = [word.lower() for word in WORDS.findall(text)]  # lowering the text first could split words
    shifts = candidate_places(words, index, scan)
    whole = in_line(words) if shifts else ""
    left: list[str | None] = list(words)
    found: list[tuple[float, int, str, int, int, int]] = []

    def holds(name: str, words_in_line: str) -> bool:
        return all(phrase in words_in_line for phrase in index.telling[name])

    def look(name: str, shift: int) -> None:
        template = index.words[name]
        matched, start, end = align(template, left, shift, scan.band)
        if matched >= scan.min_coverage * len(template) and holds(name, in_line(left[start:end])):
            weight = matched * (matched / len(template)) * (matched / (end - start))
            heapq.heappush(found, (-weight, start, name, shift, end, matched))

    for name, candidates in shifts.items():
        if not holds(name, whole):
            continue
        reached = None
        for shift in sorted(candidates):
            if reached is not None and shift - reached <= scan.band // 2:
                continue
            reached = shift
            look(name, shift)
    if not found:
        return []
    spans = [match.span() for match in WORDS.finditer(text)]
    results = []
    while found:
        _, start, name, shift, end, matched = heapq.heappop(found)
        if None not in left[start:end]:
            left[start:end] = [None] * (end - start)
            results.append((name, spans[start][0], spans[end - 1][1], matched, matched / len(index.words[name])))
        look(name, shift)
    return sorted(results, key=lambda m: m[1])


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, scan: Scan = Scan()) -> DataFrame:
    """A row for each notice found: ``doc_id, license, start, end`` (code
    points), ``matched_words`` and ``coverage`` of the template. Texts without
    notices, empty and missing ones have no row."""
    index = TemplateIndex(templates, scan)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for match in scan_text(text, index, scan)]
            columns = list(zip(*rows)) or [()] * 6
            types = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64())
            names = ["doc_id", "license", "start", "end", "matched_words", "coverage"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(F.length("text") > 0)
    return texts.mapInArrow(find, MATCHES)


def scan_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_licenses(documents(spark, tables_dir))
