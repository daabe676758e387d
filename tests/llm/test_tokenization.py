import hashlib
import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchcast.llm import queries
from switchcast.llm.bpe_automaton import TokenAutomaton
from switchcast.llm.tokenization import BpeCodec, decode_ids, encode_texts
from tests.llm.support import make_documents_df
from tests.support import assert_same_rows, make_df

# Synthetic texts that exercise normalization, pre-tokenization and special tokens.
EDGE_CASE_TEXTS = [
    "",
    " \n\t",
    "It's  THEY'LL we'd'' 12.5%",
    "ΟΔΟΣ İstanbul Straße é ́ ǅ",
    "a\x1cb\x85c d​e\0f",
    "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "日本語のテキスト 😀👍🏽 \U0010ffff",
    "word</w> </w>",
    " ".join(
        f"a{character}1{character}!{character}s" for character in map(chr, range(256))
    ),
    "a" * 3001 + " " + "ab" * 999 + "!" * 500,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> tuple[BpeCodec, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return BpeCodec(path), Tokenizer.from_file(str(path))


def apply_bpe_merges(word: str, merges) -> list[str]:
    parts = list(word)
    for left, right in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == (left, right):
                parts[i : i + 2] = [left + right]
            i += 1
    return parts


@pytest.mark.parametrize("seed", range(12))
def test_automaton_accepts_exactly_the_canonical_bpe_tokenizations(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 6:
            tokens.append(left + right)
            merges.append((left, right))
    automaton = TokenAutomaton({token: n for n, token in enumerate(tokens)}, merges)
    char_sequences = (
        chars for size in range(1, 10) for chars in product("ab", repeat=size)
    )
    for word in map("".join, char_sequences):
        assert [tokens[n] for n in automaton.encode(word)] == apply_bpe_merges(
            word, merges
        )
    for (left, u), (right, v) in product(automaton.token_of.items(), repeat=2):
        is_canonical = apply_bpe_merges(left + right, merges) == [left, right]
        assert automaton.has_arc(automaton.target[u], v) == is_canonical


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


LATIN1_TEXT = st.text(st.characters(max_codepoint=255) | st.sampled_from(" 'sTl"))


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.text() | LATIN1_TEXT | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
        max_size=8,
    )
)
def test_encode_and_decode_match_reference_tokenizer(pair, texts):
    codec, reference = pair
    ids = codec.encoder()(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    decoded = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert codec.decoder()(ids).to_pylist() == decoded


def test_encodes_and_decodes_edge_case_rows(spark, pair):
    codec, reference = pair
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (2, EDGE_CASE_TEXTS[2]),
        (50, "long text " * 30_000),
    ]
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    encoded_df = encode_texts(make_documents_df(spark, rows), codec)
    assert_same_rows(
        encoded_df.withColumn("text", decode_ids(F.col("ids"), codec)),
        [
            (row[0], ids, reference.decode(ids, False))
            for row, ids in zip(rows, expected)
        ],
    )
    invalid_ids_df = make_df(
        spark, "ids array<int>", [(None,), ([-1, 64, None, 10**6],)]
    )
    assert_same_rows(
        invalid_ids_df.select(decode_ids(F.col("ids"), codec)), [("",), ("a",)]
    )
    assert encode_texts(make_documents_df(spark, []), codec).isEmpty()


def test_query_digests_match_reference_tokenizer(spark, data_root):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = []
    for row in pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist():
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append((row["doc_id"], len(ids), *map(sha256_hex, texts)))
    assert_same_rows(queries.token_digests(spark, str(data_root / "sf0.001")), expected)
