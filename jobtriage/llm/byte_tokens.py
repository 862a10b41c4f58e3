"""Text encoding with the tokenizers library, cached so that each distinct word is tokenized only once."""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from jobtriage.llm.arrays import to_byte_buffers
from jobtriage.llm.segments import SegmentCache


class TextEncoder:
    """Produces the same token ids as `Tokenizer.encode` on whole texts with `add_special_tokens=False`."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(tokenizer.get_vocab().values())
        self._by_words = _supports_word_splitting(tokenizer)
        self._memo = SegmentCache(self._segment_ids)

    def _segment_ids(self, segments: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode
        return [
            array("i", encode(s, add_special_tokens=False).ids).tobytes()
            for s in segments
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Null texts produce no tokens."""
        data, offsets = to_byte_buffers(texts)
        return self._memo.tokenize(
            data, offsets, _find_word_ends(data) if self._by_words else offsets
        )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return one shared encoder per Python worker, so that its cache is reused across tasks."""
    return TextEncoder(definition)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens never span a `_find_word_ends` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n.,")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the positions of a space or newline after a visible character, or a period or comma after a letter."""
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    candidates = (
        np.flatnonzero((is_whitespace | (data == ord(".")) | (data == ord(",")))[3:])
        + 3
    )
    prev1 = data[candidates - 1]
    prev2 = data[candidates - 2]
    prev3 = data[candidates - 3]
    # No whitespace character has a UTF-8 lead byte in C3-DF or E4-EF.
    after_visible = (prev1 > 0x20) & (prev1 < 0x7F) | (prev2 > 0xC2) | (prev3 > 0xE3)
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    return candidates[np.where(is_whitespace[candidates], after_visible, after_letter)]
