"""Executor-side tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyward.llm.arrays import sizes_to_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Recommended amount of text to encode per call.
BATCH_SLICE_BYTES = 6 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_CALL = 1_000
_SPACING_PROBE = " It's 12.5%,\tsaid\n\nthe  naïve\r\nco-author! "


class TextEncoder:
    """A serializable tokenizer for use in Spark tasks. Only the driver needs access to the vocabulary file.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory. No special tokens are added.
    If the tokenizer ignores whitespace, text is encoded word by word and each worker caches the results, which is
    several times faster.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        # Workers reuse broadcast values across tasks, so the vocabulary cached in this dict is reused too.
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. ``texts`` must not contain nulls."""
        worker_cache = self._per_worker.value
        if "vocabulary" not in worker_cache:
            worker_cache["vocabulary"] = _Vocabulary(worker_cache["definition"])
        return worker_cache["vocabulary"].encode(texts.cast(pa.string()))


class _Vocabulary:
    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        word_by_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        self._ignores_spacing = self._ids(_SPACING_PROBE) == word_by_word_ids
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._ignores_spacing:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], _TOKEN_IDS_TYPE
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids_per_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct ``words``, encoding only the cache misses.

        Common words are seen early, so a full cache stops accepting entries instead of evicting them.
        """
        match_indices = pc.index_in(self._known_words, value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        token_ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if len(self._known_words) < _WORD_CACHE_SIZE:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return token_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            sizes = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            encoded_batches.append(
                pa.ListArray.from_arrays(
                    sizes_to_offsets(sizes), pa.array(encoded.ids, pa.uint32())
                )
            )
        return pa.concat_arrays(encoded_batches)
