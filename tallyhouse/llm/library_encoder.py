"""Encoding chunks of texts with the ``tokenizers`` library, sparing it the words it has seen."""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.tasks import Texts
from tallyhouse.llm.word_cache import (
    ID_LIST_TYPE,
    Encoder,
    WordCache,
    find_safe_split_points,
)

_WORDS_PER_CALL = 64


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """The encoder of a tokenizer in JSON. A worker keeps it, so its words outlast a task.

    It encodes whole texts, adds no special tokens and takes their spellings as ordinary text.
    Bytes that are not UTF-8 become replacement characters.
    """
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> list[int]:
        return tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[
            0
        ].ids

    parts = json.loads(definition)
    if not _is_plain_byte_level(parts):
        return lambda texts: pa.array(
            map(encode, _replace_invalid_utf8(texts)), ID_LIST_TYPE
        )

    tokenizer.model = _disable_model_cache(parts["model"])
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: Texts) -> pa.ListArray:
        """A call costs as much as a word, so words go in runs and are parted by their lengths."""
        ends_run = ~find_safe_split_points(words.data)[words.offsets]
        ends_run[::_WORDS_PER_CALL] = True
        runs = Texts(words.data, words.offsets[ends_run])
        ids = np.fromiter(chain.from_iterable(map(encode, runs)), np.int32)
        word_starts = np.searchsorted(
            np.cumsum(token_bytes[ids]), words.offsets, side="right"
        )
        return pa.ListArray.from_arrays(word_starts.astype(np.int32), ids)

    cache = WordCache(encode_words)
    return lambda texts: cache.encode(_replace_invalid_utf8(texts))


def _replace_invalid_utf8(texts: Texts) -> Texts:
    return Texts.of(
        pa.array([text.decode(errors="replace") for text in texts], pa.large_string())
    )


def _disable_model_cache(model: dict) -> BPE:
    """The library is only ever asked for new words, so looking them up would waste its time."""
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    whole_words_first = model.get("ignore_merges", False)
    return BPE(
        model["vocab"], merges, cache_capacity=0, ignore_merges=whole_words_first
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether a tokenizer splits in the usual way only, and its tokens spell just their bytes."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and all(token["special"] for token in definition["added_tokens"])
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )
