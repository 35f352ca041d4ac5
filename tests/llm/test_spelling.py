"""Spelling variants against a plain comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from kestrel.llm import spelling
from kestrel.llm.spelling import group_spellings, near_words, text_words


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return short[same + (len(a) == len(b)) :] == long[same + 1 :]


def plain_groups(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(own, key=lambda b: (-counts[b], b)) for a, own in near.items() if own}
    form = {a: b for a, b in best.items() if counts[b] >= ratio * counts[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(a, form.get(a), root(a), n, len(near[a]), counts.get(form.get(a))) for a, n in counts.items()}


@pytest.mark.parametrize("large", [0, 5, 200])
def test_near_words_of_few_letters_equal_all_pairs(spark, monkeypatch, large):
    monkeypatch.setattr(spelling, "LARGE", large)
    chooser = random.Random(large)
    words = {"".join(chooser.choices("abà", k=chooser.randint(1, 7))) for _ in range(250)} | {"x", "é" * 90, "é" * 91}
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_groups_of_whole_texts_equal_plain_python(spark):
    chooser = random.Random(1)
    counts = Counter({"garden": 200, "gardens": 40, "gardenss": 8, "gardan": 5, "Ärgernis": 30, "Ärgerns": 6, "ärgernis": 5, "lonely": 7, "seldom": 4, "tiny": 90})
    words = [w.upper() if chooser.random() < 0.1 and w.isascii() else w for w in counts.elements()]
    chooser.shuffle(words)
    texts = [(i, " 3×;".replace("×", "-").join(words[i::4]), None) for i in range(4)] + [(None, None, 1), (9, "", 1), (9, "1 2 ...", 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, n long")
    found = group_spellings(text_words(docs)).select("word", "form", "root", "n", "n_near", "form_n")
    assert {tuple(row) for row in found.collect()} == plain_groups({w: n for w, n in counts.items() if n >= 5 and len(w) >= 6})


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert group_spellings(text_words(empty)).count() == 0
    with pytest.raises(ValueError):
        group_spellings(text_words(empty), ratio=1)
