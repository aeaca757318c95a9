"""Spelling variants against edit distances by brute force; the words are made up for the test."""

import random

import pytest

from shopsignals.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(words, times=10):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= times * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


def made_up(seed, letters="abéß"):
    """Few letters, so that most words have several near ones; counts that make chains and ties."""
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.choice([3, 4, 5, 5, 6]))) for _ in range(300)}
    return {w: rng.choice([2, 2, 3, 20, 30, 300, 4000, 50_000]) for w in words} | {"a" * 3000: 9, "a" * 3001: 90}


@pytest.mark.parametrize("block_letters", [40_000, 12])
def test_variants_match_brute_force(spark, block_letters, monkeypatch):
    monkeypatch.setattr(spelling, "_BLOCK_LETTERS", block_letters)
    words = made_up(block_letters)
    rows = [(w, n, "clash") for w, n in words.items()]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n long, form string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected(words)


def test_no_words_give_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_runs_of_letters_counted_over_all_texts(spark):
    texts = ["Éclairs éclairs ÉCLAIRS", None, "", "ÉCLAIRS, bonjour2bonjour!", "日本語 short once-upon wonderful"]
    found = spelling.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n long"))
    assert sorted(map(tuple, found.collect())) == [("bonjour", 2), ("Éclairs", 3)]
