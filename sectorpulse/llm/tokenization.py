"""Encode batches of texts as token ids using a Hugging Face ``tokenizers`` file."""

import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from sectorpulse.llm.batches import (
    to_list_array,
    blocks,
    get_list_offsets,
    slice_by_bytes,
)

# Words are deduplicated across _SHARED_BYTES of text before encoding. Token ids are yielded in smaller chunks.
_SHARED_BYTES, _STRETCH_BYTES = 2**25, 2**22
_BLOCK_WORDS, _WORDS_PER_LINE = 2**14, 128

# Words whose token ids reveal whether a tokenizer is context-sensitive or case-sensitive.
_PROBE_WORDS = (
    "The",
    "the",
    "e\u0301",
    "\u0301x",
    "it's",
    "'s",
    "12",
    "3",
    "A.",
    ".",
    "b,",
    ",.",
    "ΟΔΟΣ",
    "語",
    "end.?)",
)


@dataclass(frozen=True)
class TokenizerSpec:
    """A serialized tokenizer definition, shipped to executors, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def read(cls, path: str, end_id: int) -> "TokenizerSpec":
        """Read a tokenizer file on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)


class Encoder:
    """Batch encoder that matches the library's output with special tokens, truncation and padding disabled.

    If the tokenizer has an end-of-word suffix and ignores case and whitespace, words are deduplicated across texts
    and encoded only once, which is several times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, spec: TokenizerSpec) -> None:
        # A task has one core. The library's threads would compete with other tasks and each allocate their own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._end_id = spec.end_id
        self._tokenizer = tokenizer = Tokenizer.from_str(spec.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Words made of a-z can skip the usual normalisation and pre-tokenization, which cost more than the model.
        self._model_only = Tokenizer(tokenizer.model)
        self._model_only.pre_tokenizer = WhitespaceSplit()
        vocab = tokenizer.get_vocab()
        self.id_limit = max(spec.end_id, *vocab.values()) + 1
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.id_limit, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe_texts = [
            separator.join(_PROBE_WORDS) for separator in (" ", "\n", " \t\r\n")
        ]
        probe_batch = pa.record_batch(
            {"doc_id": range(len(probe_texts)), "text": probe_texts}
        )
        self.by_words = (
            bool(suffix)
            and all(
                len(token.split()) == 1
                and not token.rstrip(string.punctuation).isalpha()
                for token in added_tokens
            )
            and next(self._word_by_word([probe_batch]))[1].equals(
                self._whole(probe_texts)
            )
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``(doc_ids, token_ids, offsets)`` per chunk of rows, appending the end token to each ``text``."""
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], _STRETCH_BYTES)
        )
        for chunk in chunks:
            if self.by_words:
                encoded = self._word_by_word(chain([chunk], chunks))
            else:
                encoded = [(chunk["doc_id"], self._whole(chunk["text"].to_pylist()))]
            for doc_ids, token_lists in encoded:
                offsets = get_list_offsets(token_lists)
                ids = np.insert(
                    token_lists.flatten().to_numpy().astype("<u4", copy=False),
                    offsets[1:],
                    self._end_id,
                )
                yield doc_ids, ids, offsets + np.arange(len(offsets))

    def _whole(
        self, texts: list[str], tokenizer: Tokenizer | None = None
    ) -> pa.ListArray:
        encodings = (tokenizer or self._tokenizer).encode_batch_fast(
            texts, add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _word_by_word(
        self, chunks: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Encode ``chunks`` until ``_SHARED_BYTES`` is reached, buffering dictionary-encoded words instead of texts."""
        documents, word_arrays, total_bytes = [], [], 0
        for chunk in chunks:
            word_lists = pc.ascii_split_whitespace(chunk["text"])
            # Copy the document ids, because a view would keep the whole batch in memory.
            documents.append(
                (
                    chunk["doc_id"].take(np.arange(len(chunk))),
                    get_list_offsets(word_lists),
                )
            )
            word_arrays.append(word_lists.flatten().dictionary_encode())
            if (total_bytes := total_bytes + chunk.nbytes) >= _SHARED_BYTES:
                break
        word_arrays = pa.chunked_array(word_arrays).unify_dictionaries().chunks
        pa.default_memory_pool().release_unused()
        token_ids_by_word = self._spell(word_arrays[0].dictionary)
        pa.default_memory_pool().release_unused()
        for (doc_ids, offsets), words in zip(documents, word_arrays, strict=True):
            ids = token_ids_by_word.take(words.indices)
            yield doc_ids, to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words, deduplicating the alphabetic stems and trailing punctuation that most share."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        # Beyond Latin-1, normalising the last letter may produce a combining mark that merges with the punctuation.
        has_safe_end = pc.or_(
            pc.equal(words, stems),
            pc.less(pc.utf8_slice_codeunits(stems, -1), "\u0100"),
        )
        is_splittable = pc.and_(pc.utf8_is_alpha(stems), has_safe_end)
        punctuated = pc.if_else(
            pc.and_(is_splittable, pc.not_equal(words, stems)), words, None
        )
        suffixes = pc.replace_substring_regex(
            punctuated, "^[^[:punct:]]+", ""
        ).fill_null("")
        alpha_stems = pc.if_else(
            is_splittable, pc.ascii_lower(stems), None
        ).dictionary_encode()
        rest = pc.if_else(is_splittable, suffixes, words).dictionary_encode()

        encoded = [self._whole([""])]
        encoded += [
            self._whole(rest.dictionary[block].to_pylist())
            for block in blocks(len(rest.dictionary), _BLOCK_WORDS)
        ]
        order = pc.sort_indices(pc.string_is_ascii(alpha_stems.dictionary))
        for block in blocks(len(order), _BLOCK_WORDS):
            encoded.append(
                self._spell_letters(alpha_stems.dictionary.take(order[block]))
            )
        stem_positions = pa.array(
            1 + len(rest.dictionary) + np.argsort(order.to_numpy(), kind="stable")
        )
        stem_idx = stem_positions.take(alpha_stems.indices).fill_null(0).to_numpy()
        segments = pa.concat_arrays(encoded).take(
            np.column_stack([stem_idx, 1 + rest.indices.to_numpy()]).ravel()
        )
        return to_list_array(segments.values, segments.offsets.to_numpy()[::2])

    def _spell_letters(self, words: pa.Array) -> pa.ListArray:
        """Join words into lines to reduce encoding overhead, then split the token ids at end-of-word tokens."""
        lines = pc.binary_join(
            to_list_array(
                words, np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
            ),
            " ",
        )
        is_ascii = pc.all(pc.string_is_ascii(lines)).as_py()
        ids = (
            self._whole(lines.to_pylist(), self._model_only if is_ascii else None)
            .flatten()
            .to_numpy()
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_list_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._whole(words.to_pylist())
        )
