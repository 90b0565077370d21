"""Tokenize text on executors. Token ids are serialized as little-endian unsigned 32-bit integers."""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airshed.llm.words import flatten_to_bytes, iter_slices, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"

_WORD_CACHE_BYTES = 32 << 20
_WORD_CACHE_SCHEMA = pa.schema(
    {"hash": pa.int64(), "word": pa.large_binary(), "ids": pa.large_binary()}
)
_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 2000
_PROBE_TEXT = " It's  a\ttest:\n\nNew York,\r\n12 345 été \u0301x\v\f. "


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a ``tokenizers`` file to the tasks; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    Its size is that of the vocabulary, whatever the corpus.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give the tokenizer file's path, or set TOKENIZER_DIR to its folder."
        )
    tokenizer_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return spark.sparkContext.broadcast(tokenizer_file.read_bytes())


def encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, eos_token_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each row's ``doc_id`` and the token ids of its full ``text`` (empty if null), followed by ``eos_token_id``."""
    encoder = _get_cached_encoder(tokenizer.value)
    eos = np.array([eos_token_id], TOKEN_ID_DTYPE)
    for batch in batches:
        encoded = (
            token_ids
            for texts in iter_slices(batch["text"], _SLICE_BYTES)
            for token_ids in encoder.encode(texts)
        )
        for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            yield doc_id, np.concatenate([token_ids, eos])


class _Encoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that discards whitespace encodes each word independently of its context, so words are
    encoded once and cached. With any other tokenizer, each text is encoded in full.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The word cache uses arrays sorted by hash, which take a third of the memory of a dict.
        self._known = pa.record_batch([[0], [b""], [b""]], _WORD_CACHE_SCHEMA)
        per_word_ids = np.concatenate(
            [self._encode_whole(word) for word in _PROBE_TEXT.split()]
        )
        self._by_word = np.array_equal(per_word_ids, self._encode_whole(_PROBE_TEXT))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._by_word:
            return [self._encode_whole(text or "") for text in texts.to_pylist()]
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        data, offsets = flatten_to_bytes(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        token_ids = data.view(TOKEN_ID_DTYPE)
        bounds = offsets[words.bounds] // TOKEN_ID_DTYPE.itemsize
        return [token_ids[start:end] for start, end in zip(bounds, bounds[1:])]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding any cache misses.

        Words are cached until the cache is full and are never evicted, since frequent words tend to appear early.
        """
        hashes = np.fromiter(map(hash, words.to_pylist()), np.int64, len(words))
        cached = self._known.take(
            np.searchsorted(self._known["hash"].to_numpy()[:-1], hashes)
        )
        is_miss = pc.not_equal(cached["word"], words)
        misses = pa.record_batch({"hash": hashes, "word": words}).filter(is_miss)
        chunks = (
            misses["word"][start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        token_ids = pa.array(
            (ids for chunk in chunks for ids in self._encode_words(chunk.to_pylist())),
            pa.large_binary(),
        )
        if len(misses) and self._known.nbytes < _WORD_CACHE_BYTES:
            self._known = pa.concat_batches(
                [self._known, misses.append_column("ids", token_ids)]
            ).sort_by("hash")
        return pc.replace_with_mask(cached["ids"], is_miss, token_ids)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(" ".join(decoded), add_special_tokens=False)
        data = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        word_starts = np.cumsum([0, *(len(word) + 1 for word in decoded)])
        bounds = (
            np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        return [data[start:end] for start, end in zip(bounds, bounds[1:])]

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: bytes) -> _Encoder:
    """Return one encoder per Python worker, so its word cache is reused across tasks."""
    return _Encoder(definition)
