"""SimHash fingerprints and components against a comparison of all pairs. All texts are made up."""

import random
import re

import pytest
import xxhash

from storeledger.llm import simhash


def expected_print(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    runs = [words[i : i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_components(rows, size, distance):
    prints = [expected_print(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return prints, [ids[g] for g in group]


def made_rows():
    rng = random.Random(8)
    words = ["Moss", "river", "the", "Être", "stone", "of", "42", "a,b", "lamp", "door"]
    base = [rng.choice(words) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "one  Two\nthree", "x" * 3000, " ".join(base), " ".join(base).upper(), " ".join(rng.choice(words) for _ in range(20000))]
    for _ in range(120):
        copy = list(base)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(80)]
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts))
    return rows + [rows[6], (rows[7][0], "of the door"), (None, texts[6]), (None, "no id and no copy of it")]


@pytest.mark.parametrize("tile", [simhash.TILE, 20])
def test_components_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rows = made_rows()
    docs = spark.createDataFrame([(i, text, "clash", 0) for i, text in rows], "doc_id long, text string, fingerprint string, bucket int").repartition(3)
    prints, groups = expected_components(rows, 4, 4)
    found = simhash.simhash_groups(docs, shingle=4).collect()
    as_rows = sorted((str(r["doc_id"]), r["fingerprint"] % (1 << 64), str(r["component_id"])) for r in found)
    assert as_rows == sorted((str(i), p, str(g)) for (i, _), p, g in zip(rows, prints, groups))
    assert len({g for g in groups}) < len(rows) - 60


@pytest.mark.parametrize("distance", [0, 1, 4])
def test_any_close_pair_agrees_on_some_choice_of_blocks(distance):
    rng = random.Random(distance)
    for classes in (1, 10**5, 10**7, 10**11):
        masks = simhash.block_masks(simhash.block_number(classes, distance), distance)
        for _ in range(200):
            apart = sum(1 << bit for bit in rng.sample(range(64), distance))
            assert any(apart & mask == 0 for mask in masks)


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
