"""Nested messages. The broken bodies are made up for the tests."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from switchcast import schemas
from switchcast.functions import strict_json
from switchcast.functions.outcomes import SYSTEM_FAILURE_CODES
from switchcast.operators import messages
from switchcast.plans.run_log import RunLog
from switchcast.queries import feeds
from tests.support import (
    assert_same_rows,
    parse_ts,
    connect_duckdb,
    make_df,
    to_decimal,
    write_tables,
)

MALFORMED_JSON = [None, "", " ", '{"a":', '{"a":1} x', "{'a':1}", "NaN", "[1,]", "[01]"]
MALFORMED_JSON += ['"\t"', "1,2", '{"a":1}]', '{"a":1},"x"]']


def make_message(
    isocode="210", time='"2024-01-30 10:05:00"', trx='{"amount":"1.5"}'
) -> str:
    return f'{{"header":{{"isocode":{isocode},"tanggal":{time}}},"trx":{trx}}}'


EDGE_CASE_JSON = [
    "7",
    "null",
    ' [ 1e2 , {"ok" : true} , [] , {} , "\\ud83d\\ude00" ] ',
    '{"":{"":1},"a":{"":[null]}}',
    '{"a.b":1,"a":{"b":"2"},"a_b":3}',
    '{"a":{"lost":1},"a":{"kept":2}}',
    '{"big":123456789012345678901234567890}',
    *[
        make_message(isocode)
        for isocode in ("210", "210.0", "2.1e2", '"210"', "210.5", "1e99", "true")
    ],
    *[
        make_message(time=time)
        for time in ('"2023-03-12 02:30:00"', '"2024-02-30 10:00:00"')
    ],
    *[make_message(time=time) for time in ('"2024-01-30"', "1")],
    *[make_message(trx=trx) for trx in ("[]", '{"amount":" 1"}')],
    make_message(trx='{"fitur":1,"responcode":0,"amount":5}'),
    make_message(trx='{"fitur":"a","fitur":"b","amount":"12345678901234567"}'),
    '{"header.isocode":210,"header.tanggal":"2024-01-30 10:05:00"}',
]


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, tmp_path) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(
        tmp_path / "data",
        switch_message=list(enumerate(MALFORMED_JSON + EDGE_CASE_JSON)),
    )


def documents(data_dir: str) -> tuple[dict, list]:
    parsed, broken = {}, []
    for message_id, body in (
        connect_duckdb(data_dir).execute("FROM switch_message").fetchall()
    ):
        try:
            parsed[message_id] = json.loads("" if body in MALFORMED_JSON else body)
        except ValueError:
            broken.append((message_id, body))
    return parsed, broken


def leaves(value, path=()):
    if isinstance(value, (dict, list)):
        for key, item in value.items() if isinstance(value, dict) else enumerate(value):
            yield from leaves(item, (*path, key))
    elif isinstance(value, bool):
        yield path, ("boolean", json.dumps(value), None)
    elif isinstance(value, (int, float)):
        yield path, ("number", None, float(value))
    else:
        yield path, ("null" if value is None else "string", value, None)


def expected_flattened_rows(parsed: dict, separator: str) -> list[tuple]:
    by_path = {
        (message_id, separator.join(map(str, path))): leaf
        for message_id, document in parsed.items()
        for path, leaf in leaves(document)
    }
    return [(*key, *leaf) for key, leaf in by_path.items()]


def set_aside(spark, folder) -> list[tuple]:
    rejects = RunLog(spark, folder, parse_ts("00:00")).rejects.read()
    records = [json.loads(row.record) for row in rejects.collect()]
    return [(record["message_id"], record["body"]) for record in records]


@pytest.mark.parametrize(
    ("query", "separator"), [(feeds.flatten_json, "."), (feeds.flatten_json_sep, "_")]
)
def test_flattening_equals_a_plain_recursion(
    spark, data_dir, tmp_path, query, separator
):
    parsed, broken = documents(data_dir)
    assert_same_rows(
        query(spark, data_dir, output_dir=str(tmp_path)),
        expected_flattened_rows(parsed, separator),
    )
    assert_same_rows(set_aside(spark, str(tmp_path)), broken)


ANY_JSON = st.recursive(
    st.none()
    | st.booleans()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda inner: st.lists(inner) | st.dictionaries(st.text("a0.:", max_size=2), inner),
    max_leaves=12,
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(ANY_JSON, min_size=10, max_size=20), st.sampled_from(["", ".", "::"]))
def test_any_document_flattens_with_any_separator(spark, values, separator):
    rows = make_df(spark, schemas.SWITCH_MESSAGE, enumerate(map(json.dumps, values)))
    expected = expected_flattened_rows(dict(enumerate(values)), separator)
    assert_same_rows(messages.flatten(rows, separator), expected)


def test_last_mention_wins_and_depth_is_no_obstacle(spark):
    bodies = [
        '{"a.b":1,"a":{"b":2},"a.b":3}',
        '[{"k" : ' * 15_000 + "4" + " } ]" * 15_000,
    ]
    bodies += [bodies[1][:-1], bodies[1] + "]", bodies[1].replace("4", "4,")]
    flat = messages.flatten(make_df(spark, schemas.SWITCH_MESSAGE, enumerate(bodies)))
    expected = [("a.b", 3.0), (".".join("0k" * 15_000), 4.0)]
    assert_same_rows(flat.select("path", "number_value"), expected)


@settings(deadline=None, database=None)
@given(ANY_JSON.map(json.dumps) | st.text('[]{},:"1 a', max_size=9))
def test_the_parser_for_deep_documents_agrees_with_the_plain_one(body):
    def outcome(parse):
        try:
            return parse(body)
        except ValueError:
            return ValueError

    decoder = json.JSONDecoder()
    deep = outcome(lambda text: strict_json._parse_iteratively(text, decoder))
    assert deep == outcome(decoder.decode)


def test_maps_keep_numbers_as_written_and_mend_lone_surrogates(spark, tmp_path):
    bodies = [
        r'{"é":1.50E1,"b":[true,null],"B":"\ud800x\ud83d\ude00\\ud800","\udc00":-0}'
    ]
    bodies += ["{}", "{"]
    data = write_tables(tmp_path, switch_message=list(enumerate(bodies)))
    paths = ["B", "b::0", "b::1", "é", "\ufffd"]
    kinds = ["string", "boolean", "null", "number", "number"]
    values = ["\ufffdx😀\\ud800", "true", None, "1.50E1", "-0"]
    lists = feeds.flatten_json_map(spark, data, "::")
    assert_same_rows(lists, [(0, paths, kinds, values), (1, [], [], [])])
    maps = feeds.flatten_json_map(spark, data, as_maps=True)
    assert_same_rows(maps.select(maps.leaves["b.0"]["value"]), [("true",), (None,)])


@pytest.mark.parametrize(
    ("query", "parses"), [(feeds.flatten_json, 12), (feeds.json_message_rollup, 2)]
)
def test_python_parses_a_body_at_most_once_in_a_job(
    spark, tmp_path, monkeypatch, query, parses
):
    counter = spark.sparkContext.accumulator(0)
    parse = strict_json._parse

    def counting(*arguments):
        counter.add(1)
        return parse(*arguments)

    monkeypatch.setattr(strict_json, "_parse", counting)
    monkeypatch.setattr(counting, "__module__", strict_json.__name__)
    bodies = [*[make_message()] * 10, '{"a":1,"a":2}', "{"]
    query(
        spark, write_tables(tmp_path, switch_message=list(enumerate(bodies)))
    ).collect()
    assert counter.value == parses


def test_profile_counts_every_leaf(spark, data_dir):
    found = defaultdict(list)
    for message_id, document in documents(data_dir)[0].items():
        for path, (kind, _, _) in leaves(document):
            found[
                ".".join(k if isinstance(k, str) else "*" for k in path), kind
            ].append(message_id)
    expected = [(*key, len(ids), len(set(ids))) for key, ids in found.items()]
    assert_same_rows(feeds.json_path_profile(spark, data_dir), expected)


def test_rollup_takes_only_well_typed_fields(spark, data_dir, tmp_path):
    parsed, broken = documents(data_dir)
    counts = Counter()
    amounts = defaultdict(list)
    untimed = 0
    for document in parsed.values():
        found = dict(leaves(document))
        texts = {
            path: text for path, (kind, text, _) in found.items() if kind == "string"
        }
        try:
            time = datetime.strptime(
                texts.get(("header", "tanggal"), ""), "%Y-%m-%d %H:%M:%S"
            )
        except ValueError:
            untimed += 1
            continue
        if found.get(("header", "isocode")) == ("number", None, 210):
            start = time.replace(minute=time.minute // 30 * 30, second=0)
            key = (
                start,
                texts.get(("trx", "fitur")),
                210,
                texts.get(("trx", "responcode")),
            )
            counts[key] += 1
            if re.fullmatch(
                r"-?\d{1,16}(\.\d\d?)?", amount := texts.get(("trx", "amount"), "")
            ):
                amounts[key].append(to_decimal(amount))

    labels = defaultdict(lambda: "gagal_bisnis", {"00": "sukses"})
    labels.update(dict.fromkeys(SYSTEM_FAILURE_CODES, "gagal_sistem"))
    expected = [
        (*key, count, sum(amounts[key]) if amounts[key] else None, labels[key[3]])
        for key, count in counts.items()
    ]
    assert_same_rows(
        feeds.json_message_rollup(spark, data_dir, output_dir=str(tmp_path)), expected
    )
    assert len(set_aside(spark, str(tmp_path))) == len(broken) + untimed
