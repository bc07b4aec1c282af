"""Document-level text quality features for any whitespace-delimited language."""

import numpy as np
import pyarrow as pa

from thermofleet.llm import arrays
from thermofleet.llm.texts import Texts, Words, byte_class

_BYTE_CLASSES = {
    "upper_case": byte_class(bytes.isupper),
    "digits": byte_class(bytes.isdigit),
    "white_space": byte_class(bytes.isspace),
    "non_ascii": byte_class(lambda byte: not byte.isascii()),
    "full_stops": byte_class(lambda byte: byte == b"."),
    "commas": byte_class(lambda byte: byte == b","),
    "symbols": byte_class(
        lambda byte: byte.isascii()
        and not (byte.isalnum() or byte.isspace() or byte in b".,")
    ),
}
_WITHIN_LINE = byte_class(lambda byte: byte not in b"\r\n")
_SENTENCE_ENDS = list(b".!?\"'")

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "n_words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_trigrams",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)


def compute_statistics(column: pa.Array) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order. Empty texts get all zeros."""
    texts = Texts.of(column)
    words = texts.lower().words()
    lines = texts.words(_WITHIN_LINE)
    hashes = words.hashes()
    text_ids = arrays.segment_ids(words.counts)
    valid_trigrams = text_ids[2:] == text_ids[:-2]
    distinct_ratio, top_word_ratio = _diversity_ratios(hashes, text_ids, len(texts))
    return np.column_stack(
        [
            *(_byte_fraction(texts, table) for table in _BYTE_CLASSES.values()),
            words.counts,
            _mean(words.lengths, words),
            _mean(words.lengths <= 3, words),
            _mean(words.lengths >= 20, words),
            distinct_ratio,
            top_word_ratio,
            _mean(~arrays.changes(hashes, text_ids), words),
            _diversity_ratios(
                arrays.rolling_hash(hashes, 3)[valid_trigrams],
                text_ids[2:][valid_trigrams],
                len(texts),
            )[0],
            words.counts / np.maximum(lines.counts, 1),
            _diversity_ratios(
                lines.hashes(), arrays.segment_ids(lines.counts), len(texts)
            )[0],
            _mean(np.isin(texts.codes[lines.stop - 1], _SENTENCE_ENDS), lines),
        ]
    )


def _byte_fraction(texts: Texts, table: bytes) -> np.ndarray:
    counts = (
        arrays.segment_sum(texts.marks(table), texts.bounds, np.int32)
        - table[ord("\n")]
    )
    return counts / np.maximum(texts.lengths, 1)


def _mean(values: np.ndarray, words: Words) -> np.ndarray:
    return arrays.segment_sum(values, words.bounds) / np.maximum(words.counts, 1)


def _diversity_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its most common item."""
    keys, counts = arrays.distinct_counts(
        text_ids << 40 | (hashes >> 24).view(np.int64)
    )
    totals = np.maximum(np.bincount(text_ids, minlength=num_texts), 1)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, keys >> 40, counts)
    return np.bincount(keys >> 40, minlength=num_texts) / totals, max_counts / totals
