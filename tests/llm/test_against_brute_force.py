"""Results of whole operators against plain Python over small made-up texts."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kestrel.llm import exact_dedup, language_model, line_dedup, near_dedup, packing, sharding
from kestrel.llm.decontamination import ItemIndex, edit_distance
from tests.llm.rows import white_space_free, words

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)


@pytest.fixture(scope="module")
def texts():
    """Documents with copies, near copies of one text, and lines that many share."""
    rng = random.Random(5)
    line = lambda: " ".join(rng.choice(["Tide", "boat", "été", "net", "x", "harbour", "of", "the"]) + str(rng.randrange(40)) for _ in range(rng.randrange(1, 30)))
    common, base = line() + " all rights reserved", " ".join(line() for _ in range(12)).split()
    out = {}
    for i in range(300):
        lines = [line() for _ in range(rng.randrange(1, 6))]
        if i % 3 == 0:
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", " \t"]) + common.upper())
        if i % 4 == 1:
            copy = list(base)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(9)}"
            lines = [" ".join(copy)]
        if i % 10 == 7:
            lines = [out[rng.choice(list(out))].replace(" ", "  ")]
        out[i * 7 % 300] = "\n".join(lines)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)


def test_exact_groups(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[white_space_free(text)].append((-len(text), i))
    for row in exact_dedup.exact_groups(docs).collect():
        content = white_space_free(texts[row["doc_id"]])
        keep = min(groups[content])[1]
        assert tuple(row) == (row["doc_id"], keep, len(groups[content]), row["doc_id"] == keep, hashlib.sha256(content.encode()).hexdigest())


def test_repeated_lines(docs, texts):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    first = {}
    for i in sorted(texts):
        for line in texts[i].split("\n"):
            first.setdefault(key(line), i)
    for row in line_dedup.deduplicate_lines(docs).collect():
        lines = texts[row["doc_id"]].split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == row["doc_id"]]
        assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


@pytest.mark.parametrize("task_shingles", [near_dedup.TASK_SHINGLES, 2000])
def test_near_duplicates(docs, texts, task_shingles, monkeypatch):
    """Also with tasks so small that clusters are split over several."""
    monkeypatch.setattr(near_dedup, "TASK_SHINGLES", task_shingles)
    sets = {}
    for i, text in texts.items():
        own = words(text)
        sets[i] = set(zip(own, own[1:], own[2:])) if len(own) > 2 else {tuple(own)} - {()}
    least = {i: i for i in texts}
    for _ in range(20):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = min(least[i], least[j])
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in texts}


def test_packed_tokens_are_those_of_the_documents(docs, texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = {i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4") for i, text in texts.items()}
    rows = packing.pack(docs, VOCABULARY).toPandas().sort_values(["sequence_id", "offset"])
    for row in rows.itertuples():
        assert zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes()) == row.ids_crc32
    assert rows.groupby("doc_id")["length"].sum().to_dict() == {i: len(own) for i, own in ids.items()}
    for _, own in rows.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        total = int(own["length"].sum())
        assert total == packing.WINDOW or total & (total - 1) == 0


def test_sum_of_squares_rule():
    windows = packing.OpenWindows(10)
    levels = [windows.place(length, new) for new, length in enumerate([6, 6, 4, 3])]
    assert levels == [(0, 0), (1, 0), (1, 6), (0, 6)]


def test_shards_are_even_and_stay_where_they_are(docs, texts):
    rows = sharding.shard_records(docs, 4, "even_shards", slots=64).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= rows["size"].max()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    again = sharding.shard_records(docs, 4, "even_shards", slots=64).toPandas()
    assert dict(zip(rows["doc_id"], rows["shard"], strict=True)) == dict(zip(again["doc_id"], again["shard"], strict=True))


def test_rebalancing_moves_only_what_it_must():
    sizes = {slot: 10 for slot in range(100)}
    before = sharding.assign_slots(sizes, 4)
    after = sharding.assign_slots(sizes, 5, before)
    assert Counter(after.values()) == dict.fromkeys(range(5), 20)
    assert {after[slot] for slot in sizes if after[slot] != before[slot]} == {4}


def test_language_model(docs, texts):
    tokens = {i: [*words(text), None] for i, text in texts.items()}
    triples = Counter(triple for own in tokens.values() for triple in zip(["<s>", "<s>", *own], ["<s>", *own], own))
    pairs = Counter((b, c) for _, b, c in triples)
    before = Counter(word for _, word in pairs)
    steps = [language_model.discounts(np.array([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)])) for counts in (triples, pairs, before)]
    total, free = Counter(), Counter()
    for counts, step in ((triples, steps[0]), (pairs, steps[1])):
        for (*context, _), n in counts.items():
            total[tuple(context)] += n
            free[tuple(context)] += step[min(n, 3)]
    spread = sum(steps[2][min(n, 3)] for n in before.values()) / len(pairs)

    def chance(a, b, word):
        lower = (before[word] - steps[2][min(before[word], 3)]) / len(pairs) + spread / (len(before) + 1)
        for context, n, step in (((b,), pairs[b, word], steps[1]), ((a, b), triples[a, b, word], steps[0])):
            if total[context]:
                lower = (n - step[min(n, 3)] + free[context] * lower) / total[context]
        return lower

    assert math.isclose(sum(chance("<s>", "<s>", word) for word in [*before, "never seen"]), 1)
    new = {1000: "Tide1 boat2 never seen Tide1", 1001: "boat3 boat3 boat3 the4"}
    tokens |= {i: [*words(text), None] for i, text in new.items()}
    scored = docs.unionByName(docs.sparkSession.createDataFrame(list(new.items()), docs.schema))
    for row in language_model.score(scored, language_model.train(docs)).collect():
        own = tokens[row["doc_id"]]
        expected = sum(math.log10(chance(*triple)) for triple in zip(["<s>", "<s>", *own], ["<s>", *own], own))
        assert math.isclose(row["score"], expected, rel_tol=1e-6)


def test_edit_distance_in_a_longer_text():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (9, 14))
        row = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            last, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (word != other)))
        assert edit_distance(item, text) == min(row)


def test_edited_items_are_found():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [[rng.choice(vocabulary) for _ in range(rng.randrange(15, 60))] for _ in range(100)]
    index = ItemIndex(list(range(100)), pa.array([" ".join(item) for item in items]), 0.15)
    found = {True: 0, False: 0}
    for edited in found:
        for i, item in enumerate(items):
            copy = list(item)
            for _ in range(len(item) // 10 if edited else 0):
                copy[rng.randrange(len(copy))] = "changed"
            around = [rng.choice(vocabulary) for _ in range(100)]
            place = rng.randrange(100)
            text = " ".join([*around[:place], *copy, *around[place:]])
            matches = [item for _, item, _ in index.matches(pa.array([text]))]
            assert set(matches) <= {i}
            found[edited] += len(matches)
    assert found[False] == 100 and found[True] == 100


@pytest.mark.parametrize("size", [1, 6, 7, 8, 13, 14, 15, 17, 20, 27, 40, 100])
def test_items_with_all_allowed_edits_are_found(size):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(500)]
    for _ in range(100):
        item = [rng.choice(vocabulary) for _ in range(size)]
        copy = [[word] for word in item]
        for place in rng.sample(range(size), int(0.15 * size)):
            copy[place] = rng.choice([["changed"], [], [item[place], "added"]])
        around = [rng.choice(vocabulary) for _ in range(rng.randrange(60))]
        place = rng.randrange(len(around) + 1)
        text = " ".join([*around[:place], *(word for part in copy for word in part), *around[place:]])
        index = ItemIndex([0], pa.array([" ".join(item)]), 0.15)
        assert (1, 0) in [(found, i) for found, i, _ in index.matches(pa.array(["w1 w2", text, "w3"]))]
