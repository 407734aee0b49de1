"""Encode texts as token ids, without truncation, using a tokenizer file from the `tokenizers` library."""

import copy
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from almoner.llm.batches import (
    Batches,
    lengths_to_offsets,
    rebatch_by_bytes,
    split_words,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ENCODED_BYTES = 5 << 20
REMEMBERED_WORDS = 2_000_000
WORDS_PER_CALL = 256

# Preprocessing steps of lower-case BPE tokenizers with end-of-word markers. They ignore whitespace and case, and
# split letters from punctuation, so a text's token ids are the concatenation of its words' token ids.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,!?;:]*$"
LOWERCASE_WORD_PATTERN = r"^[a-zß-öø-ÿ]+$"
CLOSING_PUNCTUATION = ".,!?;:"
# Delimits words that are encoded in a single call; its token id marks the end of each word's ids.
SEPARATOR = "~"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialised with the tasks, so only the driver needs the file."""

    definition: str

    @classmethod
    def from_file(cls, path: str | None = None) -> "Vocabulary":
        """By default `word_bpe_49k.json` in the folder that `TOKENIZER_DIR` names."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_text(encoding="utf-8")
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, pa.LargeListArray]]:
        """Yield small batches with the token ids of their `text` column, adding no special tokens and treating null as empty."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        word_encoder = _WordEncoder(tokenizer) if _is_wordwise(tokenizer) else None
        for batch in rebatch_by_bytes(batches, "text", ENCODED_BYTES):
            texts = batch["text"].cast(pa.string()).fill_null("")
            yield batch, (
                word_encoder.encode(texts)
                if word_encoder
                else _encode_texts(tokenizer, texts.to_pylist())
            )
            pa.default_memory_pool().release_unused()


def _is_wordwise(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        json.loads(tokenizer.normalizer.__getstate__()).get("normalizers")
        == WORDWISE_NORMALIZERS
        and json.loads(tokenizer.pre_tokenizer.__getstate__()).get("pretokenizers", [])[
            :1
        ]
        == [WORDWISE_SPLIT]
        and all(
            token.startswith("<") and len(token.split()) == 1 for token in added_tokens
        )
        and len(_encode_text(tokenizer, SEPARATOR)) == 1
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.LargeListArray:
    return pa.array(
        [np.array(_encode_text(tokenizer, text), np.uint32) for text in texts],
        pa.large_list(pa.uint32()),
    )


def _concat_lists(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class _WordEncoder:
    """Tokenizes each distinct word once and caches its ids, which is about five times faster than tokenizing whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        # Fast path: a word of lower-case letters is already normalised and split, so it can skip those steps.
        self.shortcut = Tokenizer(tokenizer.model)
        self.shortcut.pre_tokenizer = copy.deepcopy(tokenizer.pre_tokenizer)
        self.shortcut.pre_tokenizer[0] = pre_tokenizers.WhitespaceSplit()
        (self.divider,) = _encode_text(tokenizer, SEPARATOR)
        self.known = pa.array([], pa.string())
        self.known_ids = _encode_texts(tokenizer, [])

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        words, offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        return _concat_lists(
            self._spelled_out(dict_encoded.dictionary).take(dict_encoded.indices),
            offsets,
        )

    def _spelled_out(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's token ids. A plain word's lower-cased letters and trailing punctuation are looked up separately."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        letters = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, CLOSING_PUNCTUATION)), words
        )
        latin1_letters = "".join(filter(str.isalpha, map(chr, range(256))))
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, latin1_letters), "")
        parts = pa.concat_arrays([letters, punctuation]).dictionary_encode()
        interleaved = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        return _concat_lists(
            self._recalled(parts.dictionary).take(interleaved),
            np.arange(0, len(interleaved) + 1, 2),
        )

    def _recalled(self, words: pa.Array) -> pa.LargeListArray:
        if len(self.known) > REMEMBERED_WORDS:
            # Evict the newest cache entries, since common words tend to be cached early.
            self.known, self.known_ids = (
                self.known[: REMEMBERED_WORDS // 2],
                self.known_ids[: REMEMBERED_WORDS // 2],
            )
        word_indices = (
            pc.index_in(self.known, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_lowercase = pc.match_substring_regex(
            words.take(cache_misses), LOWERCASE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for tokenizer, indices in (
            (self.shortcut, cache_misses[is_lowercase]),
            (self.tokenizer, cache_misses[~is_lowercase]),
        ):
            cache_indices[indices], new_words = len(self.known) + np.arange(
                len(indices)
            ), words.take(indices)
            self.known = pa.concat_arrays([self.known, new_words])
            self.known_ids = pa.concat_arrays(
                [self.known_ids, self._encoded(tokenizer, new_words.to_pylist())]
            )
        return self.known_ids.take(cache_indices[:-1])

    def _encoded(self, tokenizer: Tokenizer, words: list[str]) -> pa.LargeListArray:
        """Encode words in batches, falling back to one call per word if any word in the batch contains the separator token."""
        ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for word_batch in batched(words, WORDS_PER_CALL):
            batch_ids = np.array(
                _encode_text(tokenizer, f" {SEPARATOR} ".join(chain(word_batch, [""]))),
                np.uint32,
            )
            separator_positions = np.flatnonzero(batch_ids == self.divider)
            if len(separator_positions) == len(word_batch):
                ids.append(batch_ids[batch_ids != self.divider])
                lengths.append(np.diff(separator_positions, prepend=-1) - 1)
            else:
                per_word_ids = _encode_texts(tokenizer, word_batch)
                ids.append(per_word_ids.values.to_numpy())
                lengths.append(per_word_ids.value_lengths().to_numpy())
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
        )
