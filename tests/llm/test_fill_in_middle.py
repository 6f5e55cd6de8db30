"""Fill-in-the-middle examples against cuts found by reading token by token."""

import hashlib
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from towerflow.llm import fill_in_middle

TEXTS = [None, "", "a", " ", "Two words", "été, naïve\n日本語 𝄞!", "has <P> inside", "<<P", "x" * 5_000 + "1" * 5_000 + " end" * 3_000, "S>a<"] * 12


def plain_example(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_version_and_can_be_undone(spark):
    rows = list(enumerate(TEXTS)) + [(3, "the same id again")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, output string, n int")
    examples = fill_in_middle.rearrange(table)
    found = examples.select("*", fill_in_middle.restored(examples.output, examples.form).alias("back")).collect()
    assert sorted((tuple(r) for r in found), key=repr) == sorted(((i, *plain_example(i, t), t or "") for i, t in rows), key=repr)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange(table.where("false")).count() == 0


@given(st.lists(st.integers(0, 5_000), max_size=300), st.integers(0, 127), st.integers(1, 64))
def test_rank_index_is_exact(steps, bound, longest):
    boundaries = np.cumsum(np.array([0, *steps], np.int64))
    index = fill_in_middle.RankIndex.fit(boundaries, bound, longest)
    assert (index.offset(np.arange(len(boundaries))) == boundaries).all()
    assert np.abs(index.residuals.astype(int)).max() <= bound


def test_few_lines_cover_regular_text():
    boundaries, _ = fill_in_middle.token_boundaries(["some words of a text " * 10_000])
    assert len(fill_in_middle.RankIndex.fit(boundaries).starts) < len(boundaries) / 1_000
