"""Licence detection using conditional compression.

A block of text compresses better with a dictionary that already contains its wording. Each template is used
as a raw Zstandard dictionary, the templates are ranked by bytes saved, and the best candidates are verified
with a word-level diff against the block.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from offblock.llm.corpus import select_text_rows
from offblock.llm.license_templates import DECISIVE_WORDS, TEMPLATES, Template
from offblock.llm.texts import iter_strings

CUE_PATTERN = r"(?i)licen[cs]e|rights\W+reserved|permission|redistribut|public\W+domain|creative\W+commons|\bcc(\W+by|0)\b"

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_NOTICE_WORDS = 40
_MIN_SAVINGS_RATIO = 0.25
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("saved_bytes", pa.int64()),
            ("missing_words", pa.string()),
            ("added_words", pa.string()),
        ]
    )
)


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    missing_words: str
    added_words: str


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    cues: str = CUE_PATTERN,
    tolerance: float = 0.25,
) -> DataFrame:
    """Scan each row for licences, returning ``doc_id``, sorted ``licenses`` and ``findings``.

    The text around each match of ``cues`` is a candidate block. A finding holds the licence, its span in code
    points (end exclusive), the bytes saved, and the words missing or added relative to the template. Up to a
    ``tolerance`` fraction of a template's words may be missing, and twice as many added, unless one changes
    the meaning, such as "not", "Lesser" or a version number. Case, punctuation and line breaks are ignored.

    Null or empty texts have no findings, and long texts are not truncated. When findings overlap, the one with
    the best word-match score is kept, with ties broken by compression rank. Null and duplicate ids are passed
    through, and empty input gives empty output.
    """

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LicenseMatcher(templates, cues, tolerance)
        for texts in batches:
            candidate_texts = pc.if_else(
                pc.match_substring_regex(texts, cues), texts, ""
            )
            yield pa.array(
                [matcher.findings(text) for text in iter_strings(candidate_texts)],
                _FINDINGS_TYPE,
            )

    scanned = select_text_rows(docs, id_col, text_col).select(
        "doc_id", find_licenses("text").alias("findings")
    )
    return scanned.select(
        "doc_id",
        array_sort(array_distinct("findings.license")).alias("licenses"),
        "findings",
    )


class _CompressionDictionary(NamedTuple):
    license: str
    words: list[str]
    compressor: zstandard.ZstdCompressor
    least_saving: float


class _TemplateDiff(NamedTuple):
    start: int
    end: int
    missing: list[str]
    added: list[str]


class LicenseMatcher:
    """Matches templates against blocks a few times their size, since noise in larger blocks hides small savings."""

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        cues: str = CUE_PATTERN,
        tolerance: float = 0.25,
    ):
        self._cues = re.compile(cues)
        self._tolerance = tolerance
        self._plain = _build_compressor(b"")
        self._by_reach: dict[int, list[_CompressionDictionary]] = {}
        for template in templates:
            radius = 1 << (len(template.text) * 3 // 2).bit_length()
            self._by_reach.setdefault(radius, []).append(self._dictionary(template))

    def findings(self, text: str) -> list[Finding]:
        matches = [
            match
            for block, entries in self._blocks(text)
            for match in self._confirmed(block, entries)
        ]
        selected, covered = [], bytearray(len(text))
        for _, finding in sorted(matches, key=lambda match: -match[0]):
            if not any(covered[finding.start : finding.end]):
                covered[finding.start : finding.end] = b"\x01" * (
                    finding.end - finding.start
                )
                selected.append(finding)
        return sorted(selected, key=lambda finding: finding.start)

    def _rank(
        self, words: Sequence[str], entries: Sequence[_CompressionDictionary]
    ) -> list[tuple[int, _CompressionDictionary]]:
        """Rank templates by descending bytes saved, requiring a minimum fraction of the saving on their own text."""
        block = " ".join(words).encode()
        baseline_size = len(self._plain.compress(block))
        savings = (
            (baseline_size - len(entry.compressor.compress(block)), entry)
            for entry in entries
        )
        return sorted(
            ((saved, entry) for saved, entry in savings if saved >= entry.least_saving),
            key=lambda s: -s[0],
        )

    def _dictionary(self, template: Template) -> _CompressionDictionary:
        words = [_normalize_word(word) for word in _WORD_PATTERN.findall(template.text)]
        template_bytes = " ".join(words).encode()
        compressor = _build_compressor(template_bytes)
        full_saving = len(self._plain.compress(template_bytes)) - len(
            compressor.compress(template_bytes)
        )
        return _CompressionDictionary(
            template.license,
            words,
            compressor,
            max(_MIN_SAVINGS_RATIO * full_saving, 1),
        )

    def _blocks(
        self, text: str
    ) -> Iterator[tuple[list[re.Match], list[_CompressionDictionary]]]:
        """Yield the tokens and templates of bounded windows, placed so any match around a cue fits entirely in one."""
        cue_offsets = [match.start() for match in self._cues.finditer(text)]
        for radius, entries in self._by_reach.items():
            last_covered = -1
            for offset in cue_offsets:
                if offset > last_covered:
                    last_covered = offset + radius // 4
                    yield list(
                        _WORD_PATTERN.finditer(
                            text, max(offset - radius, 0), last_covered + radius
                        )
                    ), entries

    def _confirmed(
        self, tokens: list[re.Match], entries: Sequence[_CompressionDictionary]
    ) -> Iterator[tuple[int, Finding]]:
        """Yield a word-match score and a finding for each candidate template match that is within tolerance."""
        words = [_normalize_word(token[0]) for token in tokens]
        for saved, entry in self._rank(words, entries):
            for start, end, missing, added in _find_approximate_matches(
                entry.words, words, self._tolerance
            ):
                is_notice = len(entry.words) <= _NOTICE_WORDS
                if not any(
                    word in DECISIVE_WORDS or is_notice and word[0].isdigit()
                    for word in missing + added
                ):
                    span = tokens[start].start(), tokens[end - 1].end()
                    score = len(entry.words) - 2 * len(missing) - len(added)
                    yield score, Finding(
                        entry.license, *span, saved, " ".join(missing), " ".join(added)
                    )


def _build_compressor(template_bytes: bytes) -> zstandard.ZstdCompressor:
    """Build a Zstandard compressor that uses ``template_bytes`` as a raw dictionary.

    A negative level leaves literals uncompressed, so any saving comes from matches alone. The dictionary is
    padded because Zstandard does not search its last bytes for matches.
    """
    dictionary = zstandard.ZstdCompressionDict(
        b" %b %b" % (template_bytes, bytes(16)), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=-1, dict_data=dictionary)


def _normalize_word(word: str) -> str:
    return word.lower().replace("licence", "license").removesuffix(".0")


def _find_approximate_matches(
    template: list[str], words: list[str], tolerance: float
) -> Iterator[_TemplateDiff]:
    """Yield each span of ``words`` that approximately matches the template, with its word-level diff."""
    words, max_missing = list(words), int(tolerance * len(template))
    while sum(word not in words for word in template) <= max_missing:
        seed = SequenceMatcher(
            None, words, template, autojunk=False
        ).find_longest_match()
        window_start = max(seed.a - seed.b - 2 * max_missing, 0)
        window = words[window_start : seed.a - seed.b + len(template) + 2 * max_missing]
        runs = SequenceMatcher(
            None, window, template, autojunk=False
        ).get_matching_blocks()[:-1]
        matched_in_text = {
            window_start + run.a + i for run in runs for i in range(run.size)
        }
        matched_in_template = {run.b + i for run in runs for i in range(run.size)}
        start, end = min(matched_in_text), max(matched_in_text) + 1
        missing = [
            word for i, word in enumerate(template) if i not in matched_in_template
        ]
        added = [words[i] for i in range(start, end) if i not in matched_in_text]
        if len(missing) <= max_missing and len(added) <= 2 * max_missing and all(added):
            negations = [
                word
                for word in words[max(start - 2, 0) : start]
                if word in ("never", "not")
            ]
            yield _TemplateDiff(start, end, missing, negations + added)
        words[seed.a : seed.a + seed.size] = [""] * seed.size
