import hashlib
import re
from collections import defaultdict
from itertools import product

from switchcast.llm import queries
from switchcast.llm.block_naming import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import assert_matches_sql, make_documents_df, generate_text
from tests.support import assert_same_rows

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def reference_grouping(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (i, ids[0], len(ids), rank == 0, digest) for rank, i in enumerate(ids)
        ]
    return expected


def test_groups_short_texts_correctly_when_every_block_is_a_hot_key(
    spark, nothing_is_small
):
    texts = [
        "".join(chars) for length in range(8) for chars in product("a ", repeat=length)
    ]
    texts += [None, "\t\r\n", "a\va", "a a", "é", "aé", "a\0", "😀a", "A"]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, "other"),
        (None, "a"),
        (None, "lone"),
        (-1, "é"),
    ]
    result_df = find_exact_duplicates(make_documents_df(spark, rows), block_bytes=2)
    assert_same_rows(result_df.select(COLUMNS), reference_grouping(rows))


def test_keeps_long_near_duplicates_and_removes_exact_duplicates(spark):
    long_text = generate_text(150_000, 1)
    unique_rows = [
        (1, long_text),
        (2, long_text[:-1] + "!"),
        (3, long_text + " "),
        (None, None),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *unique_rows,
            unique_rows[0],
            (None, None),
            (4, long_text.replace(" ", "\n ")),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df, block_bytes=1 << 18)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), unique_rows)


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.EXACT_DUPLICATES_SQL)
