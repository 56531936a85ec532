"""Restore words obfuscated with look-alike characters, spacing or repetition.

Obfuscation is modeled as a noisy channel. Each character in a candidate span has several possible decodings, each
with a cost, and a character-level language model trained on the corpus scores the decoded letters. The Viterbi
algorithm finds the lowest-cost decoding, vectorized over all spans in a batch. Costs are negative natural logarithms.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from sectorpulse.functions.numbers import sum_columns
from sectorpulse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    code_points,
    select_document_texts,
    expand_ranges,
    get_list_offsets,
    map_batches,
    map_texts,
    slice_by_bytes,
)

MAX_CHUNK_BYTES = 2**23
_NGRAM_CHUNK_BYTES = 2**20
# The decoder stores every state at every position, so spans are chunked by total length to bound memory use.
_DECODING_BYTES = 2**16

# Maps leetspeak, masking asterisks and Cyrillic homoglyphs to the letters they may represent.
_LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
}
# Characters other than spaces that are inserted to split up a word. The last four are invisible.
_SEPARATORS = ".-_*~\u00ad\u200b\u200c\u200d"

_LOOKALIKE_COST = 2.0
# Deletion costs for an isolated separator and for separators that alternate with single characters.
_SEPARATOR_COST, _ALTERNATION_COST = 5.0, 0.5
# Deletion costs for the second of two identical characters and for a repeat in a run of three or more.
_DOUBLE_COST, _RUN_COST = 10.0, 0.5
# Costs of leaving a look-alike next to a letter unchanged: when more letters follow, and for a trailing digit.
_INTRUSION_COST, _FINAL_DIGIT_COST = 6.0, 2.0

# The vocabulary is end-of-word, a-z and "other letter". The model state is the current word's last three letters.
_END, _OTHER_LETTER, _SYMBOLS = 0, 27, 28
_NUM_STATES = _SYMBOLS**3

_ODD = re.escape("".join(_LOOKALIKES))
_GAP = re.escape(_SEPARATORS)
# Longer spans are decoded in chunks of this length, which exceeds that of any real word.
_MAX_SPAN_LENGTH = 96
_SPACED_SPAN = re.compile(
    rf"(?<![\w'{_ODD}])([\w{_ODD}](?: [\w{_ODD}]){{2,{_MAX_SPAN_LENGTH}}})(?![\w'])"
)
_WORD_SPAN = re.compile(rf"([\w{_ODD}{_GAP}]{{2,{_MAX_SPAN_LENGTH}}})")


@dataclass(frozen=True)
class SpellingModel:
    """Character 4-gram model. ``surprise`` holds the negative log probability of each symbol in each state."""

    surprise: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> "SpellingModel":
        """Build a model from 4-gram counts using interpolated Witten-Bell smoothing."""
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, 5):
            ngram_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            num_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            probs = (ngram_counts + num_distinct * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_distinct
            )
        neg_log_probs = -np.log(probs).reshape(_NUM_STATES, _SYMBOLS).astype(np.float32)
        neg_log_probs[0, _END] = 0
        return cls(neg_log_probs)

    def restored(self, text: Column) -> Column:
        """Restore obfuscated words in a text column, leaving other content unchanged. Nulls become empty strings."""
        return map_texts(text, self.restore, pa.string(), MAX_CHUNK_BYTES)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Decode runs of three or more space-separated characters, then each distinct ambiguous word."""
        lookalikes, separators = (
            re.sub(r"\\([^\x00-\x7f])", r"\1", chars) for chars in (_ODD, _GAP)
        )
        double_letters = "|".join(2 * letter for letter in string.ascii_lowercase)
        texts = self._rewrite(
            texts, r"(?:^|[^\pL\pN])\S \S \S(?:[^\pL\pN]|$)", _SPACED_SPAN
        )
        word_lists = pc.split_pattern(texts, " ")
        words = word_lists.flatten().dictionary_encode()
        prefilter = rf"(?i:{double_letters})|[A-Za-z][{lookalikes}]|[{lookalikes}{separators}][A-Za-z]"
        restored = self._rewrite(words.dictionary, prefilter, _WORD_SPAN)
        return pc.binary_join(
            to_list_array(restored.take(words.indices), get_list_offsets(word_lists)),
            " ",
        )

    def _rewrite(
        self, strings: pa.Array, prefilter: str, span_pattern: re.Pattern
    ) -> pa.Array:
        """Decode ``span_pattern`` matches in the strings that match the cheap ``prefilter`` regex."""
        is_candidate = pc.match_substring_regex(strings, prefilter)
        splits = [
            span_pattern.split(text)
            for text in strings.filter(is_candidate).to_pylist()
        ]
        spans = [
            span
            for span in {span for parts in splits for span in parts[1::2]}
            if _may_be_obfuscated(span)
        ]
        replacements = {}
        for chunk in slice_by_bytes(pa.array(spans), _DECODING_BYTES) if spans else ():
            replacements.update(
                zip(spans[chunk], self._decode(spans[chunk]), strict=True)
            )
        rewritten = [
            "".join([replacements.get(part, part) for part in parts])
            for parts in splits
        ]
        return pc.replace_with_mask(
            strings, is_candidate, pa.array(rewritten, strings.type)
        )

    def _decode(self, spans: list[str]) -> list[str]:
        """Viterbi-decode each span. An appended newline forces all of a span's paths into a single final state."""
        offsets = lengths_to_offsets([len(span) + 1 for span in spans])
        arc_offsets, arc_output, arc_cost = _build_arcs(
            code_points("\n".join(spans) + "\n")
        )
        arc_symbol = _encode_symbols(arc_output)

        pos, path = offsets[:-1], np.arange(len(spans))
        state = np.zeros(len(spans), np.int64)
        cost = np.zeros(len(spans), np.float32)
        backpointers = []
        while len(pos):
            parent, arc = expand_ranges(
                arc_offsets[pos], arc_offsets[pos + 1] - arc_offsets[pos]
            )
            pos = pos[parent]
            state = state[parent]
            symbol = arc_symbol[arc]
            is_deletion = arc_output[arc] == 0
            cost = (
                cost[parent]
                + arc_cost[arc]
                + np.where(is_deletion, 0, self.surprise[state, symbol])
            )
            state = np.where(
                is_deletion,
                state,
                (state * _SYMBOLS + symbol) % _NUM_STATES * (symbol != _END),
            )
            node = pos * _NUM_STATES + state
            order = np.lexsort((cost, node))
            best = order[np.diff(node[order], prepend=-1) != 0]
            backpointers.append((path[parent[best]], pos[best], arc_output[arc[best]]))
            path = np.flatnonzero(arc_output[arc[best]] != ord("\n"))
            pos = pos[best[path]] + 1
            state = state[best[path]]
            cost = cost[best[path]]

        decoded = np.zeros(offsets[-1], "<u4")
        for parent, pos, character in reversed(backpointers):
            path = np.append(path, np.flatnonzero(character == ord("\n")))
            decoded[pos[path]] = character[path]
            path = parent[path]
        return decoded[decoded != 0].tobytes().decode("utf-32-le").split("\n")[:-1]


def train_spelling_model(docs: DataFrame) -> SpellingModel:
    """Train a character 4-gram model on ``text``. At most 28 ** 4 counts are collected, regardless of corpus size."""
    schema = pa.schema([("gram", pa.int64()), ("count", pa.int64())])
    ngrams_df = map_batches(
        select_document_texts(docs).select("text"), _count_partition_ngrams, schema
    )
    totals = ngrams_df.groupBy("gram").agg(*sum_columns("count")).toArrow()
    counts = np.bincount(
        totals["gram"].to_numpy(), totals["count"].to_numpy(), _NUM_STATES * _SYMBOLS
    )
    return SpellingModel.of_counts(counts)


def count_ngrams(text: str) -> np.ndarray:
    """Count the occurrences of each (state, next symbol) pair in a text."""
    symbols = _encode_symbols(code_points(f"   {text} "))
    ngrams = symbols[3:].astype(np.int32)
    in_word = True
    for lag in range(1, 4):
        prev_symbols = symbols[3 - lag : -lag]
        in_word = in_word & (prev_symbols != _END)
        ngrams += (prev_symbols * in_word) * np.int32(_SYMBOLS**lag)
    return np.bincount(ngrams[ngrams != 0], minlength=_NUM_STATES * _SYMBOLS)


def _count_partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    counts = np.zeros(_NUM_STATES * _SYMBOLS, np.int64)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _NGRAM_CHUNK_BYTES):
            counts += count_ngrams(" ".join(batch["text"][chunk].to_pylist()))
    yield [np.flatnonzero(counts), counts[counts > 0]]


def _may_be_obfuscated(span: str) -> bool:
    """Check for an ASCII letter, so that numbers and words written entirely in another script are left unchanged."""
    return any(map(string.ascii_letters.__contains__, span))


def _encode_symbols(characters: np.ndarray) -> np.ndarray:
    lookup = np.full(0x10001, _OTHER_LETTER, np.uint8)
    # Treat ASCII non-letters, punctuation and symbol blocks, and code points outside the BMP as word boundaries.
    lookup[:0xC0] = lookup[0x2000:0x3040] = lookup[-1] = _END
    lookup[code_points(string.ascii_letters)] = np.tile(np.arange(1, 27), 2)
    return lookup.take(characters, mode="clip")


def _build_arcs(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the decoding lattice: arc offsets per character, arc output code points (0 for deletion) and arc costs."""
    positions = np.arange(len(seen))
    symbol = _encode_symbols(seen)
    is_letter = symbol != _END
    is_span_end = seen == ord("\n")
    is_digit = (seen >= ord("0")) & (seen <= ord("9"))
    is_lookalike = np.isin(seen, code_points("".join(_LOOKALIKES)))
    letter_or_end_idx = np.flatnonzero(is_letter | is_span_end)
    is_trailing = is_span_end[
        letter_or_end_idx[np.searchsorted(letter_or_end_idx, positions)]
    ]
    is_separator = np.isin(
        seen, code_points(f" {_SEPARATORS}")
    ) & ~_has_marked_neighbour(is_span_end)
    in_word = is_letter | is_separator & _has_marked_neighbour(is_letter)
    is_word_lookalike = is_lookalike & _has_marked_neighbour(in_word)
    arcs = [
        (
            positions,
            seen,
            is_word_lookalike
            * np.where(is_trailing, is_digit * _FINAL_DIGIT_COST, _INTRUSION_COST),
        )
    ]

    lookalike_idx = np.flatnonzero(is_lookalike)
    for char, letters in _LOOKALIKES.items():
        arcs += [
            (
                lookalike_idx[seen[lookalike_idx] == ord(char)],
                ord(letter),
                _LOOKALIKE_COST,
            )
            for letter in letters
        ]
    is_alternating = _has_marked_neighbour(is_separator, 2)[is_separator]
    arcs.append(
        (
            np.flatnonzero(is_separator),
            0,
            np.where(is_alternating, _ALTERNATION_COST, _SEPARATOR_COST),
        )
    )
    lowercased = np.where(is_letter & (symbol != _OTHER_LETTER), seen | 0x20, seen)
    is_repeat = (lowercased == np.roll(lowercased, 1)) & (is_letter | is_lookalike)
    in_run = _has_marked_neighbour(is_repeat)[is_repeat]
    arcs.append(
        (np.flatnonzero(is_repeat), 0, np.where(in_run, _RUN_COST, _DOUBLE_COST))
    )

    pos, output, cost = map(
        np.concatenate, zip(*(np.broadcast_arrays(*arc) for arc in arcs), strict=True)
    )
    order = np.argsort(pos, kind="stable")
    return (
        lengths_to_offsets(np.bincount(pos)),
        output[order],
        cost[order].astype(np.float32),
    )


def _has_marked_neighbour(mask: np.ndarray, distance: int = 1) -> np.ndarray:
    return np.roll(mask, distance) | np.roll(mask, -distance)
