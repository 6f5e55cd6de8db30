"""Operators on documents, on small odd rows: nulls, empty and long texts, copies, extra columns."""

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from towerflow.llm import byte_bpe, jaccard, language, packing, personal_data, token_files
from towerflow.llm.tokens import tokenizer_json

WORDS = "the cat sat on a mat while two dogs ran past and nobody in the old house saw what had moved near them".split()
# Made up for these tests, the personal data included.
TEXTS = [
    None, "", " ", "  \n  ", "a", "Plain words.", " ".join(WORDS), " ".join(WORDS).upper(), " ".join([*WORDS, "again"]),
    " ".join(WORDS[::-1]), "x " * 30_000, "<|endoftext|> 日本語  don't   stop", "mail ann.b@example.com or +1 (555) 010-9999, card 4111 1111 1111 1111 at 10.0.0.1",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, None if i % 3 else "en", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids long")


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_str(tokenizer_json(packing.TOKENIZER))
    tokenizer.encode_special_tokens = True
    return [e.ids + [2] for e in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_every_document_in_order(spark, documents, encoded, tmp_path):
    token_files.write_token_files(documents, str(tmp_path / "ids"), tokenizer_json(token_files.TOKENIZER))
    found = token_files.token_index(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    starts = np.cumsum([0, *map(len, encoded)])
    assert [tuple(r) for r in found] == [(i, starts[i], len(ids), crc(ids)) for i, ids in enumerate(encoded)]


def test_packing_places_every_token_once_without_gaps(documents, encoded):
    placed = packing.place(packing.cut_documents(documents, tokenizer_json(packing.TOKENIZER)))
    for r in placed.collect():
        assert r.ids == encoded[r.doc_id][r.start : r.start + r.length] and r.ids_crc32 == crc(r.ids)
    whole = packing.sequences(placed).collect()
    assert sum(r.n_tokens for r in whole) == sum(map(len, encoded))
    assert all(len(r.ids) == r.n_tokens <= packing.CAPACITY and r.offsets[0] == 0 for r in whole)


def test_byte_bpe_agrees_with_its_library(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS), "rb") as file:
        content = file.read()
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(content))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.encode_and_decode(documents, content).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_alike_documents_match_brute_force(documents):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    sets = [shingles(t) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                component = [component[j] if c == component[i] else c for c in component]
    found = jaccard.similar_documents(documents).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), c) for s, c in zip(sets, component)]
    kept = jaccard.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(component))


def test_many_near_copies_group_as_by_brute_force(spark):
    """Edited copies of one text, many of them just short of being alike to it but not to each other."""
    draw = random.Random(1)
    base, texts = [f"w{draw.randrange(3000)}" for _ in range(150)], []
    for _ in range(150):
        words = list(base)
        for _ in range(draw.randrange(9)):
            words[draw.randrange(150)] = f"w{draw.randrange(3000)}"
        texts.append(words[: 150 - draw.choice([0, 0, draw.randrange(20)])])
    sets = [{tuple(words[k : k + 4]) for k in range(len(words) - 3)} for words in texts]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(one & other) >= 85 * len(one | other):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = jaccard.similar_documents(rows, 4, 85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group and len(set(group)) > 1


def test_personal_data_by_rule_and_by_pattern(spark, documents):
    found = personal_data.redact(documents).where("doc_id = 12").first()
    assert found.text == "mail [email] or [phone], card [card] at [ip]" and found.ids == 12
    known = [(i, f"passport hotline +49 30 12345{i:02}") for i in range(30)]
    rows = spark.createDataFrame([*known, (99, "passport hotline 030 1234567")], "doc_id long, text string")
    learnt = personal_data.find_personal_data(rows).where("doc_id = 99").first()
    assert not learnt.spans and [tuple(s) for s in learnt.learnt] == [(3, 17, 28)]


def test_a_pattern_does_not_confirm_itself(spark):
    """Numbers after the same words as phone numbers, but nowhere else, are no phone numbers for sure."""
    rows = [(i, f"call us +49 30 12345{i:02}") for i in range(12)] + [(50 + i, f"call us 80012{i:02}") for i in range(10)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(not r.learnt and len(r.spans) == (r.doc_id < 50) for r in found)


def test_base_rules_match_plain_version():
    draw = random.Random(2)
    parts = ["ann.b@ex-a.co.uk", "a@b", "@", ".", " ", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "12", "x", "é", "-", "("]
    luhn = lambda digits: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    digits = lambda found: re.sub("[^0-9]", "", found)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(n) <= 255 for n in found.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda found: 16 <= len(digits(found)) <= 19 and luhn(digits(found))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 8 <= len(digits(found)) <= 15),
    ]
    for _ in range(3_000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        plain = [(kind, *m.span()) for kind, (rule, sound) in enumerate(rules) for m in re.finditer(rule, text) if sound(m[0])]
        assert personal_data.rule_spans(text) == plain, text


def test_long_lists_of_numbers_take_linear_time():
    started = time.process_time()
    for text in ("".join(f"{i}- " for i in range(150_000)), "1- " * 300_000, "10.0.0.1 " * 100_000, "(1 " * 300_000):
        assert len(list(personal_data.possible_finds(text))) <= 300_000
    assert time.process_time() - started < 4


def test_columns_named_like_intermediate_results_stay(documents):
    named = documents.withColumns({name: F.lit(5.0) for name in ("score", "lang_pred", "text_hash", "found_spans", "row", "spans")})
    for stage in (language.keep_known_language, personal_data.redact, jaccard.keep_one_of_each_group):
        found = stage(named)
        assert found.columns == named.columns
        assert all(r[name] == 5.0 for r in found.collect() for name in named.columns[4:])


def test_language_needs_letters(spark, documents):
    german = spark.createDataFrame([(50, "die Katze und der Hund schlafen in dem alten Haus", "de", 0)], documents.schema)
    found = {r.doc_id: r for r in language.identify(documents, language.train_profiles(documents.union(german))).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 3}
    assert found[6].lang_pred == "en" and all(0 <= r.score <= 1 for r in found.values())


def test_empty_tables(documents):
    none = documents.where("false")
    definition = tokenizer_json(packing.TOKENIZER)
    assert jaccard.similar_documents(none).isEmpty() and personal_data.redact(none).isEmpty()
    assert packing.sequences(packing.place(packing.cut_documents(none, definition))).isEmpty()
    assert language.identify(none, language.train_profiles(none)).isEmpty()


def test_pipeline_keeps_columns_until_the_last_stage(spark, documents, tmp_path):
    documents.withColumn("n_chars", F.length("text").cast("long")).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
