"""A lattice of all possible SentencePiece segmentations for a batch of texts.

Texts are split into words wherever no piece spans two adjacent characters. The pieces that can follow a position depend
only on the rest of its word, so the lattice has one state per distinct word suffix in the batch; state 0 is the end of
a word.
"""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from sectorpulse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    code_points,
    get_list_offsets,
)

_SPACE = "\u2581"
_CHARACTER_BITS = 21
_PAIR_BITS = 20


class Vocabulary:
    """An array-backed SentencePiece model. Ids of ``size + code point`` represent out-of-vocabulary characters."""

    def __init__(self, model_path: str) -> None:
        self.processor = model = SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        self.size = model.get_piece_size()
        pieces = [model.id_to_piece(piece_id) for piece_id in range(self.size)]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        ]
        self.byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece_id, piece in enumerate(pieces)
            if model.is_byte(piece_id)
        }
        self.adds_space = model.normalize("a").startswith(_SPACE)

        surfaces = {
            piece_id: pieces[piece_id].replace(_SPACE, " ").encode()
            for piece_id in normal_ids
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in self.byte_ids.items()
        }
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self.size)],
            pa.large_binary(),
        )

        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if (scores == np.rint(scores)).all():
            # BPE models store ranks rather than probabilities, so estimate the probabilities with Zipf's law.
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probs = np.full(self.size + 1, scores.min())
        self.log_probs[normal_ids] = scores

        children, piece_id_by_node = {}, {}
        self.joined_pairs = np.zeros(2**_PAIR_BITS, bool)
        for piece_id in normal_ids:
            node = 0
            for character in pieces[piece_id]:
                node = children.setdefault(
                    node << _CHARACTER_BITS | ord(character), len(children) + 1
                )
            piece_id_by_node[node] = piece_id
        bigrams = "".join(
            {
                first + second
                for piece_id in normal_ids
                for first, second in pairwise(pieces[piece_id])
            }
        )
        self.joined_pairs[_hash_bigrams(code_points(bigrams))[::2]] = True
        self.trie = pd.Index(list(children))
        self.piece_at = np.array(
            [piece_id_by_node.get(node, -1) for node in range(len(children) + 1)],
            np.int32,
        )

    def with_fallback(self, ids: np.ndarray) -> np.ndarray:
        """Replace out-of-vocabulary characters with byte pieces, or with the unknown id if the model has none."""
        if ids.max(initial=0) < self.size:
            return ids
        oov_positions = np.flatnonzero(ids >= self.size)
        fallbacks = [
            self._spelling(chr(piece_id - self.size))
            for piece_id in ids[oov_positions].tolist()
        ]
        insert_positions = (oov_positions - np.arange(len(oov_positions))).repeat(
            [len(fallback) for fallback in fallbacks]
        )
        return np.insert(
            np.delete(ids, oov_positions), insert_positions, np.concatenate(fallbacks)
        )

    def ascii_fallback(self) -> np.ndarray:
        """Return the single fallback id for each ASCII character, used when it is out of vocabulary."""
        return np.array(
            [self._spelling(chr(code_point))[0] for code_point in range(128)]
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = self.processor.unk_id()
        list_offsets = get_list_offsets(ids)
        valid_ids = np.where((flat_ids >= 0) & (flat_ids < self.size), flat_ids, unk_id)
        _, byte_offsets, content = self.surfaces.take(valid_ids).buffers()
        texts = []
        for first_idx, (start, end) in zip(
            list_offsets[:-1],
            pairwise(np.frombuffer(byte_offsets, np.int64)[list_offsets]),
            strict=True,
        ):
            text = str(content[start:end], "utf-8", "replace")
            texts.append(
                text.removeprefix(" ")
                if text and self.adds_space and valid_ids[first_idx] != unk_id
                else text
            )
        return texts

    def _spelling(self, character: str) -> list[int]:
        return (
            [self.byte_ids[byte] for byte in character.encode()]
            if self.byte_ids
            else [self.processor.unk_id()]
        )


class Lattice:
    """A segmentation lattice in CSR format, with each state's edge offsets in ``first``.

    Each edge has a ``piece``, ``span`` and ``target``. A segmentation's probability is proportional to the product of
    its piece probabilities raised to ``alpha``. ``log_prob`` is an edge's log probability given its ``source``, so its
    sum along a path is the log probability of that segmentation.
    """

    def __init__(self, vocabulary: Vocabulary, texts: list[str], alpha: float) -> None:
        normalized = [vocabulary.processor.normalize(text) for text in texts]
        self.text_bounds = lengths_to_offsets([len(text) for text in normalized])
        characters = code_points("".join(normalized))
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joined_pairs[_hash_bigrams(characters)]
        is_boundary[self.text_bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(characters, word_offsets).dictionary_encode()
        levels, word_states = _index_suffixes(words.dictionary)
        self.word_starts = word_offsets[:-1]
        self.word_states = word_states[words.indices.to_numpy()]

        level_offsets = lengths_to_offsets([len(level) for level in levels])
        self.source, self.target, self.piece, self.span = _build_edges(
            vocabulary, np.concatenate(levels)
        )
        self.first = lengths_to_offsets(
            np.bincount(self.source, minlength=level_offsets[-1])
        )
        log_weights = (
            alpha * vocabulary.log_probs[np.minimum(self.piece, vocabulary.size)]
        )
        log_normalizers = np.zeros(level_offsets[-1])
        for low, high in pairwise(level_offsets[1:].tolist()):
            edges = slice(self.first[low], self.first[high])
            log_weights[edges] += log_normalizers[self.target[edges]]
            log_normalizers[low:high] = np.logaddexp.reduceat(
                log_weights[edges], self.first[low:high] - edges.start
            )
        self.log_prob = np.minimum(log_weights - log_normalizers[self.source], 0)
        with np.errstate(divide="ignore"):
            self.log_prob_of_others = np.log(-np.expm1(self.log_prob))

        self._cumulative = np.exp(self.log_prob)
        edge, end = self.first[1:-1], self.first[2:]
        while len(edge):
            has_next = edge + 1 < end
            edge, end = edge[has_next] + 1, end[has_next]
            self._cumulative[edge] += self._cumulative[edge - 1]
        self._cumulative[self.first[2:] - 1] = np.inf

    def complete(
        self, prefix_lengths: np.ndarray, start_states: np.ndarray, draws: np.ndarray
    ) -> list[np.ndarray]:
        """Sample the rest of each text's path, resuming from ``start_states`` after ``prefix_lengths`` characters.

        ``draws`` holds one uniform random number per character. All words advance together, one piece per iteration.
        """
        resume_positions = self.text_bounds[:-1] + prefix_lengths
        is_pending = self.word_starts >= resume_positions.repeat(
            np.diff(np.searchsorted(self.word_starts, self.text_bounds))
        )
        positions = np.append(resume_positions, self.word_starts[is_pending])
        states = np.append(start_states, self.word_states[is_pending])
        sampled_edges = np.full(len(draws), -1, np.int32)
        while len(active := np.flatnonzero(states)):
            positions = positions[active]
            edge = self.first[states[active]]
            draw = draws[positions]
            unresolved = np.flatnonzero(draw >= self._cumulative[edge])
            while len(unresolved):
                edge[unresolved] = next_edge = edge[unresolved] + 1
                unresolved = unresolved[draw[unresolved] >= self._cumulative[next_edge]]
            sampled_edges[positions] = edge
            positions = positions + self.span[edge]
            states = self.target[edge]
        piece_starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[piece_starts].astype(np.intp),
            np.searchsorted(piece_starts, self.text_bounds[1:-1]),
        )


def _hash_bigrams(characters: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. Collisions are harmless: they only leave two words unsplit."""
    return (characters[:-1] * np.uint32(1031) + characters[1:]) & np.uint32(
        2**_PAIR_BITS - 1
    )


def _index_suffixes(words: pa.BinaryArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct suffixes by length, bit-packed as (next state, first character), and each word's state."""
    lengths = pc.binary_length(words).to_numpy() // 4
    word_ends = np.cumsum(lengths)
    characters = np.frombuffer(words.buffers()[2] or b"", "<u4")
    levels = [np.zeros(1, np.int64)]
    states = np.zeros(len(words), np.int64)
    num_states = 1
    active = np.arange(len(words))
    while len(active := active[lengths[active] >= len(levels)]):
        codes, level = pd.factorize(
            states[active] << _CHARACTER_BITS
            | characters[word_ends[active] - len(levels)]
        )
        states[active] = num_states + codes
        levels.append(level)
        num_states += len(level)
    return levels, states


def _build_edges(vocabulary: Vocabulary, suffixes: np.ndarray) -> list[np.ndarray]:
    """Return source, target, piece and span for every piece that starts a suffix, sorted by source, longest first."""
    next_state, first_char = np.divmod(suffixes, 2**_CHARACTER_BITS)
    source = target = np.arange(1, len(suffixes))
    node = np.zeros(len(source), np.int64)
    edges_by_span = []
    while len(source) or not edges_by_span:
        node = (
            vocabulary.trie.get_indexer(node << _CHARACTER_BITS | first_char[target])
            + 1
        )
        piece = vocabulary.piece_at[node]
        target = next_state[target]
        if not edges_by_span:
            oov_chars = first_char[source[piece < 0]]
            piece[piece < 0] = np.where(
                oov_chars < 128,
                vocabulary.ascii_fallback()[oov_chars % 128],
                vocabulary.size + oov_chars,
            )
        matched = np.flatnonzero(piece >= 0)
        edges_by_span.append(
            (
                source[matched],
                target[matched],
                piece[matched],
                np.full(len(matched), len(edges_by_span) + 1),
            )
        )
        active = np.flatnonzero((node > 0) & (target > 0))
        source = source[active]
        target = target[active]
        node = node[active]
    columns = [
        np.concatenate(column, dtype=np.int32)
        for column in zip(*reversed(edges_by_span), strict=True)
    ]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]
