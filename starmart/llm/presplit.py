"""Pre-tokenize texts into the words that BPE merges apply to, as specified by a tokenizer file."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from starmart.llm.arrays import as_binaries, unpack_binary_array
from starmart.llm.words import is_white_space

# The byte-level alphabet contains no space. Each special token is encoded as one character above the alphabet.
WORD_END = " "
FIRST_SPECIAL_LETTER = ord(max(ByteLevel.alphabet())) + 1
# Latin, Greek and Cyrillic letters, no two of which combine under normalization.
ALPHABETIC = [chr(code) for code in range(0x500) if chr(code).isalpha()]
# The last two UTF-8 bytes of every non-ASCII whitespace character, the highest of which is U+3000.
MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
PROBE_TEXT = "It's one,  TwoWords.\nThree 34 x.y!\n\nEnd. \u00a0 "


class WordSplitter:
    """Splits text chunks into words encoded in the byte-level alphabet, each terminated by `WORD_END`.

    Most chunks are a single run of letters and take a fast path: a per-letter lookup table of the normalizer and
    pre-tokenizer output. All other chunks go through the normalizer and pre-tokenizer directly.
    """

    def __init__(
        self,
        normalizer: Normalizer | None,
        pre_tokenizer: PreTokenizer,
        special_tokens: Sequence[str],
    ):
        self.normalizer = normalizer
        self.pre_tokenizer = pre_tokenizer
        self.special_letters = {
            token: chr(code)
            for code, token in enumerate(special_tokens, FIRST_SPECIAL_LETTER)
        }
        longest_first = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self.special_pattern = re.compile(f"({longest_first or '(?!)'})")

        suffix = self._split("a")
        encodings = {
            letter: self._split(letter + "a").removesuffix(suffix)
            for letter in [" ", *ALPHABETIC]
        }
        letters = "".join(
            letter for letter in ALPHABETIC if WORD_END not in encodings[letter]
        )
        self.spellings = [
            encodings.get(chr(code)) for code in range(ord(ALPHABETIC[-1]) + 1)
        ]
        self.plain_pattern = f"^ ?[{letters}]+$"

        sample_text = f"{letters} {PROBE_TEXT}{letters} {letters}"
        if not letters or "".join(
            self.spell(split_into_chunks(pa.array([sample_text]))[0])
        ) != self._split(sample_text):
            raise ValueError(
                "The pre-tokenizer has to keep runs of letters whole and apart from punctuation."
            )

    def spell(self, chunks: pa.Array) -> list[str]:
        """Encode each chunk as `WORD_END`-terminated words in the byte-level alphabet."""
        plain_mask = (
            pc.match_substring_regex(chunks, self.plain_pattern)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        return [
            (
                chunk.translate(self.spellings) + WORD_END
                if is_plain
                else self._split(chunk)
            )
            for chunk, is_plain in zip(
                chunks.to_numpy(zero_copy_only=False), plain_mask, strict=True
            )
        ]

    def _split(self, chunk: str) -> str:
        words = []
        for part in self.special_pattern.split(chunk):
            if part in self.special_letters:
                words.append(self.special_letters[part])
            else:
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                words += [
                    word for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return "".join(word + WORD_END for word in words)


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return chunks that can be pre-tokenized independently, and the index of each text's first chunk.

    Texts are split only at guaranteed word boundaries: before a space that follows a non-whitespace character,
    between an ASCII letter and a comma or period, and before an ASCII letter that follows a period and a newline.
    """
    data, text_starts = unpack_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_period = data == ord(".")
    is_boundary[1:-1] = is_letter[:-1] & (is_period[1:] | (data[1:] == ord(",")))
    is_boundary[2:-1] |= is_period[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]

    space_positions = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_bytes = data[space_positions - 1]
    follows_whitespace = is_white_space(prev_bytes) | np.isin(
        data[space_positions - 2].astype(np.uint16) << 8 | prev_bytes,
        MULTIBYTE_SPACE_SUFFIXES,
    )
    is_boundary[space_positions[~follows_whitespace]] = is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_binaries(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, text_starts
    )
