"""Tokenize texts without truncation, using a vocabulary file from the ``tokenizers`` library."""

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from citelake.llm.batches import from_byte_buffer, to_byte_buffer, slices
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_BYTES = 4
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_VOCABULARY_BYTES = 64 << 20
# About 50 MB per worker, held even while it is idle. Additional chunks are too rare to be worth caching.
_CHUNK_CACHE_SIZE = 340_000
_MAX_CACHED_CHUNK_LENGTH = 32
# A word of Latin letters, optionally preceded by a newline that forms a separate pre-token.
_PLAIN_WORD = re.compile("(\n?)( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)")
# Byte-level vocabularies map non-printable Latin-1 bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_SYMBOLS = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit token ids, without adding special tokens.

    A byte-level vocabulary never merges a word with the space or punctuation after it. Texts are split at
    those boundaries, and each distinct chunk is encoded once and cached, which gives the same ids several
    times faster. With any other vocabulary, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str, cache: dict[bytes, bytes]):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_byte_level = _is_plain_byte_level(self._tokenizer)
        self._merge = self._tokenizer.model.tokenize
        self._remembered = cache

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's token count. Null texts have no tokens."""
        data, text_offsets = to_byte_buffer(texts.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._is_byte_level:
            is_boundary[_find_word_ends(data)] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_byte_buffer(data, chunk_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            self._remembered.get(chunk) or self._encode_chunk(chunk)
            for chunk in distinct_chunks
        ]
        ids, id_offsets = to_byte_buffer(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return (
            ids.view("<u4"),
            np.diff(id_offsets[np.searchsorted(chunk_offsets, text_offsets)])
            // ID_BYTES,
        )

    def encode_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield ``(batch, ids, lengths)`` for each bounded slice of the batches, by encoding its ``text`` column."""
        for batch in slices(batches):
            yield batch, *self.encode(batch["text"])
        pa.default_memory_pool().release_unused()

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if self._is_byte_level and (match := _PLAIN_WORD.fullmatch(text)):
            # The chunk is already fully pre-tokenized, so apply the BPE merges directly.
            pieces = [
                codecs.charmap_decode(piece.encode(), None, _BYTE_SYMBOLS)[0]
                for piece in match.groups()
                if piece
            ]
            ids = [token.id for piece in pieces for token in self._merge(piece)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        encoded = array("I", ids).tobytes()
        if (
            len(self._remembered) < _CHUNK_CACHE_SIZE
            and len(chunk) <= _MAX_CACHED_CHUNK_LENGTH
        ):
            self._remembered[chunk] = encoded
        return encoded


def broadcast_encoder(
    spark: SparkSession, vocabulary_path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast the vocabulary and return a function that tasks call to get an :class:`Encoder`.

    Executors don't need access to the file. It defaults to ``DEFAULT_VOCABULARY`` in the directory given by
    the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    # Workers reuse broadcast values across tasks, so caching the encoder there builds it once per worker.
    # Building a tokenizer for each task is slow and leaks a few megabytes every time.
    broadcast_state = spark.sparkContext.broadcast(
        (path.read_text(encoding="utf-8"), [])
    )

    def get_or_create_encoder() -> Encoder:
        tokenizer_json, encoder_cache = broadcast_state.value
        if not encoder_cache:
            encoder_cache.append(Encoder(tokenizer_json, {}))
        return encoder_cache[0]

    return get_or_create_encoder


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, which includes one end-of-document token."""
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary_path)
    docs = docs.drop("n_tokens")

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _, lengths in get_encoder().encode_batches(batches):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(lengths + 1)
            )

    return docs.mapInArrow(
        count_batch_tokens,
        StructType([*docs.drop("text").schema]).add("n_tokens", "long"),
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that texts are split only by the standard byte-level regex, and no added token can cross a word end."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content) and not token.rstrip
            for token in added_tokens
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word ends in UTF-8 data.

    A word ends at a space or newline after a visible character, or at a period or comma after an ASCII letter.
    """
    offsets = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    offsets = offsets[offsets >= 2]
    prev_byte = data[offsets - 1]
    lowered = data[offsets - 1] | 0x20
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible = (ord("!") <= prev_byte) & (prev_byte <= ord("~")) | (
        data[offsets - 2] >= 0xC3
    )
    return offsets[
        np.where(
            data[offsets] <= ord(" "),
            is_visible,
            (ord("a") <= lowered) & (lowered <= ord("z")),
        )
    ]
