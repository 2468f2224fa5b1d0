"""Batch tokenization of text columns with a ``tokenizers`` vocabulary.

A byte-level BPE tokenizer never merges across the start of a word. Texts are therefore split into words with
vectorized operations and each distinct word is encoded only once, which produces the same ids several times
faster. Other tokenizers fall back to encoding each text in full.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from hireloom.functions.arrow import map_arrow_partitions
from hireloom.llm.rows import TEXT, split_batch_by_bytes

ID_TYPE = np.dtype("<u4")

_TEXT_BATCH_SIZE = 4 << 20
_CACHE_BYTES = 32 << 20
_ID_LIST_TYPE = pa.large_list(pa.uint32())

# Byte class flags. _INK (known non-whitespace) excludes C2 and E1 to E3, which can start multi-byte whitespace.
_SPACE = 1
_BREAK = 2
_INK = 4
_LETTER = 8
_STOP = 16
_BYTE_CLASS_MEMBERS = {
    _SPACE: string.whitespace.encode(),
    _BREAK: b"\t\n\r",
    _INK: bytes({*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}),
    _LETTER: string.ascii_letters.encode(),
    _STOP: string.punctuation.encode(),
}
_BYTE_CLASS_TABLE = bytes(
    sum(flag for flag, members in _BYTE_CLASS_MEMBERS.items() if byte in members)
    for byte in range(256)
)

# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    chr(256 + _UNPRINTABLE.index(byte)) if byte in _UNPRINTABLE else chr(byte)
    for byte in range(256)
]
# The pre-tokenizer never splits a run of letters. Unicode versions in use agree on letters up to the end of Cyrillic.
_LETTER_RUN = r"^ ?[^\PL\x{500}-\x{10FFFF}]+$"

type EncodedDocument = tuple[int | None, np.ndarray]


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_encoded(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    partition_func: Callable[[Iterator[EncodedDocument]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Tokenize each partition and pass its ``(doc_id, token_ids)`` pairs to ``partition_func`` in order.

    ``eos_id`` is appended to every document. Null text is treated as empty, so it yields only ``eos_id``.
    The tokenizer definition is broadcast to the executors.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedDocument]:
        encoder = None
        for batch in batches:
            encoder = encoder or ColumnEncoder(
                Tokenizer.from_str(tokenizer_broadcast.value)
            )
            for chunk in split_batch_by_bytes(batch, "text", _TEXT_BATCH_SIZE):
                ids, offsets = encoder.encode(chunk["text"])
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = (offsets + np.arange(len(offsets))).tolist()
                for doc_id, start, end in zip(
                    chunk["doc_id"].to_pylist(), offsets, offsets[1:]
                ):
                    yield doc_id, ids[start:end]

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"coalesce({TEXT}, '') AS text")
    return map_arrow_partitions(
        texts, lambda batches: partition_func(encode_batches(batches)), schema
    )


class ColumnEncoder:
    """Batch encoder that produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)
        pre_tokenizer = tokenizer.pre_tokenizer
        self._is_wordwise = (
            tokenizer.normalizer is None
            and isinstance(self._model, models.BPE)
            and not self._model.dropout
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                added_token == " " or added_token.strip().isalpha()
                for added_token in self._added
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the ``len(texts) + 1`` offsets that delimit them."""
        if self._is_wordwise:
            words, word_offsets = self._cut(texts.cast(pa.large_string()))
            dict_encoded = words.dictionary_encode()
            id_lists = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            id_lists = self._encode_whole(texts)
            word_offsets = np.arange(len(texts) + 1)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[word_offsets]

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, only at guaranteed token boundaries that leave both sides' tokenization unchanged."""
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = data[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        byte_classes = np.frombuffer(
            data.to_pybytes().translate(_BYTE_CLASS_TABLE), np.uint8
        )
        is_boundary = np.zeros(len(byte_classes) + 1, bool)
        is_boundary[offsets] = True
        precedes_non_space = ((byte_classes[1:] & _INK) > 0) & ~is_boundary[1:-1]
        is_boundary[:-2] |= precedes_non_space & ((byte_classes[:-1] & _SPACE) > 0)
        is_boundary[1:-1] |= precedes_non_space & ((byte_classes[:-1] & _BREAK) > 0)
        is_boundary[1:-1] |= ((byte_classes[:-1] & _LETTER) > 0) & (
            (byte_classes[1:] & _STOP) > 0
        )
        for added_token in self._added:
            for row in np.flatnonzero(pc.match_substring(texts, added_token)):
                is_boundary[offsets[row] + 1 : offsets[row + 1]] = False
        boundaries = np.flatnonzero(is_boundary)
        return pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data
        ), boundaries.searchsorted(offsets)

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        """Return the token ids of each word. New words are encoded, and cached until the cache is full."""
        is_cache_hit = pc.is_in(self._known_words, unique_words)
        cached_words = self._known_words.filter(is_cache_hit)
        cached_ids = self._known_ids.filter(is_cache_hit)
        cache_misses = unique_words.filter(
            pc.invert(pc.is_in(unique_words, cached_words))
        )
        is_letter_run = pc.match_substring_regex(cache_misses, _LETTER_RUN)
        new_words = [
            cache_misses.filter(is_letter_run),
            cache_misses.filter(pc.invert(is_letter_run)),
        ]
        new_ids = [self._merge(new_words[0]), self._encode_whole(new_words[1])]
        if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, *new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        indices = pc.index_in(
            unique_words, pa.concat_arrays([cached_words, *new_words])
        )
        return pa.concat_arrays([cached_ids, *new_ids]).take(indices)

    def _merge(self, letter_runs: pa.Array) -> pa.Array:
        """Apply BPE merges directly to words that need no pre-tokenization."""
        byte_level_text = (
            "\n".join([*letter_runs.to_numpy(False), ""])
            .encode()
            .decode("latin-1")
            .translate(_BYTE_TO_UNICODE)
        )
        ids, offsets, get_id = [], [0], attrgetter("id")
        for tokens in map(
            self._model.tokenize,
            byte_level_text.split(_BYTE_TO_UNICODE[ord("\n")])[:-1],
        ):
            ids += map(get_id, tokens)
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(
            pa.array(offsets, pa.int64()), pa.array(ids, pa.uint32())
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
