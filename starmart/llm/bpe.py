"""Byte-pair encoding and decoding of documents with a tokenization automaton.

A byte-level `tokenizer.json` is broadcast, and every Python worker compiles its merges once.
Texts are pre-tokenized into words as configured in that file, and the automaton applies all merges.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.arrays import (
    as_binaries,
    as_lists,
    unpack_binary_array,
    unpack_list_array,
    sizes_to_offsets,
)
from starmart.llm.automaton import NO_TOKEN, TokenAutomaton
from starmart.llm.presplit import (
    FIRST_SPECIAL_LETTER,
    WORD_END,
    WordSplitter,
    split_into_chunks,
)
from starmart.llm.tasks import map_blocks, select_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")
# Each distinct word is encoded once per block, so encoding benefits from larger blocks than other operators.
ENCODING_BLOCK_BYTES = 3 << 20
CHUNK_BATCH_SIZE = 8192
CHUNK_CACHE_SIZE = 200_000


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def encode(docs_df: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Tokenize each row's full `text` without a shuffle and return its `doc_id` and token `ids`.

    The ids are an integer array or, if `packed`, a binary of little-endian unsigned 32-bit integers. Special
    tokens in the text map to their ids, but none are added. Null or empty text yields no ids. Null and duplicate
    document ids pass through, empty input yields empty output, and other columns are dropped.
    """
    get_tokenizer = _broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder, _ = get_tokenizer()
        return [
            batch["doc_id"],
            (as_binaries if packed else as_lists)(*encoder.encode(batch["text"])),
        ]

    schema = f"doc_id long, ids {'binary' if packed else 'array<int>'}"
    return map_blocks(
        select_texts(docs_df), encode_batch, schema, block_size=ENCODING_BLOCK_BYTES
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode token ids in either output format of `encode` and return each row's `doc_id`, `ids` and `text`.

    Null `ids` decode to an empty string, unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    Null and duplicate document ids pass through, empty input yields empty output, and other columns are dropped.
    """
    get_tokenizer = _broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)
    ids_df = encoded_df.select("doc_id", "ids")

    def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        (_, decoder), ids = get_tokenizer(), batch["ids"]
        id_lists = (
            ids
            if pa.types.is_list(ids.type)
            else as_lists(*unpack_binary_array(ids, TOKEN_ID_DTYPE))
        )
        return [*batch.columns, decoder.decode(id_lists)]

    return map_blocks(
        ids_df,
        decode_batch,
        f"{ids_df.schema.toNullable().toDDL()}, text string",
        sized_by="ids",
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run packed `encode` and `decode` in one Python pass to show what the tokenizer preserves of each text."""
    get_tokenizer = _broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def round_trip_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder, decoder = get_tokenizer()
        encoded = encoder.encode(batch["text"])
        return [
            batch["doc_id"],
            as_binaries(*encoded),
            decoder.decode(as_lists(*encoded)),
        ]

    return map_blocks(
        select_texts(docs_df),
        round_trip_batch,
        "doc_id long, ids binary, text string",
        block_size=ENCODING_BLOCK_BYTES,
    )


class Encoder:
    """A BPE encoder. `inner_symbol` and `last_symbol` map non-final and word-final characters to base tokens."""

    def __init__(
        self,
        splitter: WordSplitter,
        automaton: TokenAutomaton,
        inner_symbol: np.ndarray,
        last_symbol: np.ndarray,
    ):
        self.splitter = splitter
        self.automaton = automaton
        self.inner_symbol = inner_symbol
        self.last_symbol = last_symbol
        self.known_chunks = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. The first `CHUNK_CACHE_SIZE` distinct chunks are cached."""
        chunks, chunk_offsets = split_into_chunks(texts)
        dict_array = pa.concat_arrays([self.known_chunks, chunks]).dictionary_encode()
        n_cached = len(self.known_chunks)
        new_batches = [
            dict_array.dictionary.slice(i, CHUNK_BATCH_SIZE)
            for i in range(n_cached, len(dict_array.dictionary), CHUNK_BATCH_SIZE)
        ]
        encoded = pa.concat_arrays(
            [self.known_ids, *map(self._encode_chunks, new_batches)]
        )
        self.known_chunks, self.known_ids = (
            dict_array.dictionary[:CHUNK_CACHE_SIZE],
            encoded[:CHUNK_CACHE_SIZE],
        )
        ids, offsets = unpack_list_array(encoded.take(dict_array.indices[n_cached:]))
        return ids, offsets[chunk_offsets]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        pretokenized = self.splitter.spell(chunks)
        code_points = np.frombuffer(
            "".join(pretokenized).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        symbols = np.where(
            np.roll(code_points, -1) == ord(WORD_END),
            self.last_symbol[code_points],
            self.inner_symbol[code_points],
        )
        tokens = self.automaton.paths(symbols)
        ends = np.flatnonzero(tokens != NO_TOKEN)
        return as_lists(
            tokens[ends].astype(TOKEN_ID_DTYPE),
            np.searchsorted(ends, sizes_to_offsets(list(map(len, pretokenized)))),
        )


@dataclass(frozen=True)
class Decoder:
    """A BPE decoder that looks up each token's bytes in `labels` and joins them with `separator`."""

    labels: pa.Array
    separator: bytes

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = pc.list_flatten(ids).cast(pa.int64()).fill_null(NO_TOKEN).to_numpy()
        valid_indices = np.flatnonzero((flat_ids >= 0) & (flat_ids < len(self.labels)))
        offsets = np.searchsorted(
            valid_indices,
            sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
        )
        joined = pc.binary_join(
            as_lists(self.labels.take(flat_ids[valid_indices]), offsets),
            pa.scalar(self.separator),
        )
        return pa.array(
            [value.as_py().decode(errors="replace") for value in joined], pa.string()
        )


@lru_cache(maxsize=2)
def compile_tokenizer(definition: str) -> tuple[Encoder, Decoder]:
    """Compile a tokenizer's JSON definition, raising `ValueError` if the automaton cannot reproduce it."""
    tokenizer = Tokenizer.from_str(definition)
    spec = json.loads(tokenizer.to_str())
    _check_supported(spec)
    vocab = tokenizer.get_vocab()
    suffix = spec["model"]["end_of_word_suffix"] or ""

    special_tokens = [token["content"] for token in spec["added_tokens"]]
    splitter = WordSplitter(
        tokenizer.normalizer, tokenizer.pre_tokenizer, special_tokens
    )
    inner_symbol, last_symbol = np.full(
        (2, FIRST_SPECIAL_LETTER + len(special_tokens)), NO_TOKEN
    )
    for char in ByteLevel.alphabet():
        inner_symbol[ord(char)], last_symbol[ord(char)] = (
            vocab[char],
            vocab[char + suffix],
        )
    inner_symbol[FIRST_SPECIAL_LETTER:] = last_symbol[FIRST_SPECIAL_LETTER:] = [
        vocab[token] for token in special_tokens
    ]

    symbols = sorted({*inner_symbol.tolist(), *last_symbol.tolist()} - {NO_TOKEN})
    merges = [
        (vocab[left], vocab[right], vocab[left + right])
        for left, right in spec["model"]["merges"]
    ]
    automaton = TokenAutomaton.compile(symbols, merges, max(vocab.values()) + 1)
    return Encoder(splitter, automaton, inner_symbol, last_symbol), _build_decoder(
        vocab, special_tokens, spec["decoder"] is not None
    )


def _broadcast_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], tuple[Encoder, Decoder]]:
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: compile_tokenizer(definition.value)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or model["continuing_subword_prefix"]
        or model["ignore_merges"]
    ):
        raise ValueError("Only plain BPE models are supported.")
    last_steps = (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1],
        spec["decoder"] or {"type": "ByteLevel"},
    )
    if any(step.get("type") != "ByteLevel" for step in last_steps):
        raise ValueError("Only byte-level pre-tokenizers and decoders are supported.")
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    for token in spec["added_tokens"]:
        if any(token[option] for option in unsupported_options) or set(
            token["content"]
        ) & set(" .,"):
            raise ValueError(
                "Added tokens have to be matched literally and hold no space, comma or full stop."
            )
    ranks = {left + right: rank for rank, (left, right) in enumerate(model["merges"])}
    for rank, (left, right) in enumerate(model["merges"]):
        if (
            ranks[left + right] != rank
            or max(ranks.get(left, -1), ranks.get(right, -1)) > rank
        ):
            raise ValueError(
                "Every token has to be made by one merge of earlier tokens."
            )


def _build_decoder(
    vocab: dict[str, int], special_tokens: list[str], has_byte_decoder: bool
) -> Decoder:
    """Build the decoder. If the tokenizer file defines none, raw token strings are joined with spaces."""
    # In the byte-level alphabet, code points below 256 map to the same byte; the rest map to the other bytes in order.
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    unicode_to_byte = dict(
        zip(
            [code for code in alphabet if code > 255],
            sorted(set(range(256)) - set(alphabet)),
        )
    )
    labels = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        is_byte_level = has_byte_decoder and token not in special_tokens
        labels[token_id] = (
            token.translate(unicode_to_byte).encode("latin-1")
            if is_byte_level
            else token.encode()
        )
    return Decoder(pa.array(labels, pa.binary()), b"" if has_byte_decoder else b" ")
