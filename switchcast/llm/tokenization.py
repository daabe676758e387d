"""BPE encoding and decoding of DataFrames using a compiled tokenization automaton."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from switchcast.llm.batches import slice_batches
from switchcast.llm.bpe_automaton import TokenAutomaton
from switchcast.llm.selection import text_or_empty

# Maximum entry count and key length for each per-task cache of token ids.
_MEMO_ENTRIES, _MEMO_LENGTH = 800_000, 64

# Printable Latin-1 characters, whose properties are stable across Unicode versions, and the
# normalizers that process each such character independently.
_LATIN1_CHARS = bytes([*range(0x21, 0x7F), *range(0xA1, 0x100)]).decode("latin-1")
_PER_CHARACTER_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class BpeCodec:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Encoding uses that library only for normalization and pre-tokenization, so both steps match it
    for every character. It is given no vocabulary; the automaton produces the tokens.
    """

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        unsupported_flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *["normalized"] * bool(spec["normalizer"]),
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or any(token[flag] for token in added_tokens for flag in unsupported_flags)
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.automaton = TokenAutomaton(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self.special = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self.special).items()
        }
        self.labels = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._text_rules = json.dumps(spec | {"model": empty_model, "added_tokens": []})

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to token ids, caching the result for each word."""
        tokenizer = Tokenizer.from_str(self._text_rules)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        encode_word = self.automaton.encode
        word_cache = _BoundedCache(lambda word: array("i", encode_word(word)).tobytes())

        def encode_by_words(text: str) -> bytes:
            return b"".join(
                [word_cache[word] for word, _ in pre_tokenize(normalize(text))]
            )

        def encode_span(span: bytes) -> bytes:
            text = span.decode()
            if split_latin1 and not text.strip(_LATIN1_CHARS):
                return b"".join([word_cache[word] for word in split_latin1(text)])
            return encode_by_words(text)

        split_latin1 = _build_latin1_splitter(json.loads(self._text_rules), normalize)
        span_cache = _BoundedCache(encode_span)

        def encode_by_spans(text: str) -> bytes:
            return b"".join(map(span_cache.__getitem__, text.encode().split()))

        # If whitespace produces no tokens, whole whitespace-delimited spans can be cached.
        encode_ordinary = (
            encode_by_words
            if pre_tokenize(normalize(" \t\n\v\f\r"))
            else encode_by_spans
        )
        specials_longest_first = sorted(self.special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, specials_longest_first)) or '(?!)'})"
        )

        def encode(text: str) -> bytes:
            return b"".join(
                (
                    array("i", [self.special[part]]).tobytes()
                    if index % 2
                    else encode_ordinary(part)
                )
                for index, part in enumerate(special_pattern.split(text))
            )

        def encode_batch(texts: pa.Array) -> pa.ListArray:
            encoded = [encode(text.as_py()) for text in texts]
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            return pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(encoded), np.int32)
            )

        return encode_batch

    def decoder(self) -> Callable[[pa.ListArray], pa.Array]:
        """Return a function that maps ids to tokens and joins them with the configured decoder."""
        token_decoder = Tokenizer.from_str(self._text_rules).decoder

        def decode_batch(ids: pa.ListArray) -> pa.Array:
            flat_ids = ids.flatten().fill_null(-1).to_numpy()
            in_range = (flat_ids >= 0) & (flat_ids < len(self.labels))
            tokens = self.labels.take(pa.array(flat_ids, mask=~in_range))
            offsets = np.cumsum(np.r_[0, ids.value_lengths().fill_null(0).to_numpy()])
            null_indices = np.flatnonzero(
                tokens.is_null().to_numpy(zero_copy_only=False)
            )
            token_lists = pa.ListArray.from_arrays(
                offsets - null_indices.searchsorted(offsets), tokens.drop_null()
            )
            if token_decoder is None:
                return pc.binary_join(token_lists, " ")
            return pa.array(
                [token_decoder.decode(row.as_py()) for row in token_lists], pa.string()
            )

        return decode_batch


def encode_texts(
    docs: DataFrame, codec: BpeCodec, with_decoded: bool = False
) -> DataFrame:
    """Tokenize every row of ``docs`` without a shuffle, returning ``doc_id`` and token ``ids``.

    ``with_decoded`` adds ``decoded``, the ids decoded back to text in the same pass. No special
    tokens are added, but any that appear literally in a text map to their ids. A null or empty text
    yields an empty array, and texts and words are never truncated. Null document ids and duplicate
    rows pass through, other columns are ignored, and empty input produces empty output.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = codec.encoder(), codec.decoder()
        for batch in slice_batches(batches, "text"):
            ids = encode(batch["text"])
            encoded = batch.select(["doc_id"]).append_column("ids", ids)
            yield (
                encoded.append_column("decoded", decode(ids))
                if with_decoded
                else encoded
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        encode_partition, schema + ", decoded string" * with_decoded
    )


def decode_ids(ids: Column, codec: BpeCodec) -> Column:
    """Decode id arrays to text, skipping null and unknown ids. A null array yields an empty string."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.decoder(), batches)

    return decoded(ids)


def _build_latin1_splitter(
    spec: dict, normalize: Callable
) -> Callable[[str], list[str]] | None:
    """Build a fast Latin-1 pre-tokenizer that matches the library, or None if ``spec`` is unsupported."""
    match spec["pre_tokenizer"]:
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            find_words = regex.compile(pattern).findall
        case _:
            return None
    normalizer = spec["normalizer"] or {"normalizers": []}
    if not all(
        step in _PER_CHARACTER_NORMALIZERS
        for step in normalizer.get("normalizers", [normalizer])
    ):
        return None
    to_byte_level = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    normalize_map = str.maketrans({char: normalize(char) for char in _LATIN1_CHARS})
    byte_level_map = str.maketrans(
        {char: to_byte_level(char)[0][0] for char in _LATIN1_CHARS}
    )
    return lambda span: [
        word.translate(byte_level_map)
        for word in find_words(span.translate(normalize_map))
    ]


class _BoundedCache(dict):
    """A memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        if len(key) <= _MEMO_LENGTH:
            self[key] = value
        return value
