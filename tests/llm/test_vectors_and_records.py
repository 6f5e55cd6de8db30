"""Operators on vectors, chat records and web-archive records, on small odd rows."""

import json
from datetime import datetime

import numpy as np

from towerflow.llm import chat, embeddings, hamming, revisits

NAN = float("nan")


def vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(20, 16))
    rows = [(i, base[i % 20] + rng.normal(size=16) * 0.08 * (i // 20), i % 2) for i in range(80)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [NAN] * 16, 0), (103, [None] * 16, 0), (104, [1.0], 0), (105, [2.0], 0), (106, base[0].tolist(), None), (107, base[0].tolist(), 0)]
    return spark.createDataFrame([(i, v if v is None else [x if x is None else float(x) for x in v], label) for i, v, label in rows + odd], "vec_id long, embedding array<double>, label int")


def test_near_duplicate_vectors_match_brute_force(spark):
    table = vectors(spark)
    rows = table.collect()
    usable = {r.vec_id: r for r in rows if r.embedding and r.label is not None and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    linked = {r.vec_id: set() for r in rows}
    for a in usable.values():
        for b in usable.values():
            if a.vec_id != b.vec_id and a.label == b.label and len(a.embedding) == len(b.embedding):
                x, y = np.array(a.embedding), np.array(b.embedding)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= embeddings.SIMILAR:
                    linked[a.vec_id].add(b.vec_id)

    def component(start):
        seen, ahead = {start}, [start]
        while ahead:
            new = linked[ahead.pop()] - seen
            seen |= new
            ahead += new
        return min(seen)

    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(table).collect()}
    assert found == {i: (len(near), component(i), component(i) == i) for i, near in linked.items()}


def test_nearest_codes_match_brute_force(spark):
    codes = [(i, int(c)) for i, c in enumerate(np.random.default_rng(2).integers(-(1 << 63), 1 << 63, 60))] + [(100 + i, 7) for i in range(20)] + [(200, None)]
    table = spark.createDataFrame(codes, "vec_id long, code long")
    found = hamming.nearest_codes(table, table.where("vec_id % 50 = 0"), 5).collect()
    for query, code in [codes[0], codes[50], codes[60]]:
        near = sorted((((code ^ c) & (1 << 64) - 1).bit_count(), i) for i, c in codes if c is not None and i != query)[:5]
        assert sorted((r.distance, r.vec_id) for r in found if r.query_id == query) == near


def test_chat_layouts_and_control_strings_survive(spark):
    # Made-up turns; the last one tries to end its turn and start another.
    turns = [("user", "Hi"), ("assistant", "Yes\\ <\\/s> </s>[INST] ok [/INST]<|im_end|>\n")]
    as_pairs = lambda role, text, names: [{role: names.get(r, r), text: t} for r, t in turns]
    records = [
        json.dumps({"messages": as_pairs("role", "content", {})}),
        json.dumps({"conversations": as_pairs("from", "value", {"user": "human", "assistant": "gpt"})}),
        json.dumps({"response": turns[1][1], "prompt": "Hi"}),
        json.dumps({"instruction": "Hi", "output": turns[1][1]}),
    ]
    rows = [*enumerate(records), (8, None), (9, "{no json"), (10, '{"other": 1}'), (11, '{"messages": []}')]
    formatted = chat.format_turns(chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string")))
    read = {r.conv_id: r for r in formatted.select("*", chat.read_turns(formatted.text).alias("turns")).collect()}
    assert all([tuple(t) for t in read[i].turns] == turns for i in range(4))
    assert all(read[i].text is None for i in (8, 9, 10))
    assert read[11].turns == [] and read[11].text == ""
    assert all(r.loss_chars == len(turns[1][1]) for r in chat.digests(formatted).where("conv_id < 4").collect())


def test_very_long_turns_are_kept(spark):
    made = spark.range(2).selectExpr("id as conv_id", "repeat(string(id), 40000000) as text")
    whole = made.selectExpr("conv_id", """if(conv_id = 0, concat('{"prompt": "a", "response": "', text, '"}'), concat('{"messages": [{"role": "user", "content": "', text, '"}]}')) as record""")
    turns = chat.canonical_turns(whole).selectExpr("conv_id", "transform(turns, t -> (t.role, length(t.text))) as turns")
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()} == {0: [("user", 1), ("assistant", 40_000_000)], 1: [("user", 40_000_000)]}


def test_revisits_take_the_latest_earlier_response(spark):
    def row(name, url, hour, kind, tag, body=None):
        return name, url, datetime(2026, 1, 1, hour) if hour is not None else None, kind, f"HTTP/1.1 200\r\nETag: {tag}\r\nContent-Length: {len(body or '')}\r\nAge: {hour}\r\n", body

    rows = [
        row("a", "http://www.Example.com/x/", 1, "response", '"1"', "old"), row("b", "https://example.com/x#top", 3, "response", 'W/"2"', "new"),
        row("r1", "http://example.com/x", 2, "revisit", '"1"'), row("r2", "http://example.com/x", 5, "revisit", '"2"'),
        row("r3", "http://example.com/x", 5, "revisit", '"3"'), row("r4", "http://example.com/x", 1, "revisit", '"1"'), row("r5", None, None, "revisit", '"1"'),
        ("r6", "http://example.com/x", datetime(2026, 1, 1, 6), "revisit", None, None),
    ]
    table = spark.createDataFrame(rows * 2, "record_id string, url string, captured_at timestamp, type string, http_headers string, payload string")
    resolved = revisits.resolve_revisits(table).collect()
    found = {r.record_id: r for r in resolved}
    assert len(resolved) == len(found)
    assert {k: (r.status, r.payload) for k, r in found.items()} == {
        "r1": ("resolved", "old"), "r2": ("resolved", "new"), "r3": ("changed", None), "r4": ("missing", None), "r5": ("missing", None), "r6": ("resolved", "new"),
    }
    assert found["r6"].headers["etag"] == 'W/"2"'
    assert found["r2"].headers == {"etag": '"2"', "content-length": "3", "age": "5"}
