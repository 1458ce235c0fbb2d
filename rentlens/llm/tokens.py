"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rentlens.llm.texts import WordCache, split_words, utf8_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
_WORDS_PER_CALL = 512
_LETTER, _STOP = 1, 2
_BYTE_CLASS_TABLE = bytes(
    _LETTER if bytes([b]).isalpha() else _STOP if b in b".,;:!?" else 0
    for b in range(256)
)
_PROBE_TEXT = " Two  WORDS,\tthen\n\n3 more\v\f's ... Été! (a.b);c:d?! it's.\r\n"


class Encoder:
    """Encodes whole texts without special tokens and appends ``eos_id`` to each.

    If the tokenizer uses an end-of-word suffix, lowercases and drops whitespace, a word's ids do not depend on its
    context, so each distinct word is encoded only once. Any other tokenizer receives the texts unchanged.
    """

    def __init__(self, definition: str, eos_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._memo = WordCache(self._encode_words)
        self._is_wordwise = bool(suffix) and np.array_equal(
            *(
                encode(pa.array([_PROBE_TEXT]))[0]
                for encode in (self._by_word, self._by_text)
            )
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        ids, offsets = (
            self._by_word(texts) if self._is_wordwise else self._by_text(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        id_lists = pa.array(encodings, pa.list_(pa.uint32()))
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word. Splitting off trailing punctuation and lowercasing leaves far fewer distinct words."""
        byte_classes = np.frombuffer(
            utf8_bytes(texts)[0].tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
        )
        words = split_words(
            texts,
            cuts=np.flatnonzero(
                (byte_classes[1:] == _STOP) & (byte_classes[:-1] == _LETTER)
            )
            + 1,
        )
        id_lists = self._memo(
            words.values,
            lambda raw: pc.if_else(pc.ascii_is_alpha(raw), pc.ascii_lower(raw), raw),
        )
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[words.bounds]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        indices_by_encoder = {
            self._encode_plain: np.flatnonzero(is_alpha),
            self._encode_any: np.flatnonzero(~is_alpha),
        }
        encoded_chunks = [(np.empty(0, np.uint32), np.zeros(1, np.int64))]
        for encode, indices in indices_by_encoder.items():
            for start in range(0, len(indices), _WORDS_PER_CALL):
                chunk = words.take(indices[start : start + _WORDS_PER_CALL])
                encoded_chunks.append(
                    encode(chunk.to_numpy(zero_copy_only=False).tolist())
                )
        ids, lengths = map(np.concatenate, zip(*encoded_chunks))
        id_lists = pa.ListArray.from_arrays(np.cumsum(lengths, dtype=np.int32), ids)
        return id_lists.take(
            np.argsort(np.concatenate(list(indices_by_encoder.values())))
        )

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one text, split at end-of-word tokens. Return the ids and per-word counts."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (
            (ids, lengths)
            if len(lengths) == len(words) and lengths.sum() == len(ids)
            else self._encode_any(words)
        )

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return np.array(encoding.ids, np.uint32), lengths


def broadcast_encoder(
    spark: SparkSession, eos_id: int, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a local tokenizer file and return a function that tasks call to get its encoder.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. The encoder is stored in the broadcast value,
    so later tasks on the same worker reuse its word cache.
    """
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": tokenizer_file.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in tokenizer_bc.value:
            # Disable tokenizer parallelism because each task has only one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_bc.value["encoder"] = Encoder(
                tokenizer_bc.value["definition"], eos_id
            )
        return tokenizer_bc.value["encoder"]

    return get_encoder
