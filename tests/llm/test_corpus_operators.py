"""Operators that compare documents or vectors with all others, against brute force on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from barlake.llm import line_chunks, mixing, nearest, ngram_join, repeated_passages
from barlake.llm.components import components

DOCS = "doc_id long, text string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n)]


# ---- n-gram join
def shingle_words(text: str | None) -> set:
    found = (text or "").lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def linked_groups(rows: list[tuple]) -> dict[int, int]:
    sets = {i: shingle_words(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicate_groups_equal_brute_force(spark, scratch):
    rng = random.Random(3)
    rows: list[tuple] = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One\ttwo"), (None, "one two"), (5, "one"), (6, "a b c d e")]
    common = prose(9, 60)
    for family in range(12):
        base = prose(family, rng.choice([6, 12, 40, 150, 900]))
        for _ in range(rng.choice([1, 3, 12])):
            text = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, len(base) // 25])):
                text[rng.randrange(len(text))] = f"w{rng.random()}"
            rows.append((len(rows), " ".join(text)))
        rows.append((len(rows), " ".join(prose(50 + family, 8 * family) + common)))
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_shingles", F.lit("clash")).repartition(5)
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in ngram_join.near_duplicate_groups(docs, scratch).collect()}
    expected = linked_groups(rows)
    assert got == {i: (g, len(shingle_words(dict(rows)[i]))) for i, g in expected.items()}
    kept = ngram_join.drop_near_duplicates(docs, f"{scratch}-drop")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values()) | {None}


def test_join_of_an_empty_table(spark, scratch):
    assert ngram_join.near_duplicate_groups(spark.createDataFrame([], DOCS), scratch).count() == 0


def test_components_of_paths_and_stars(spark, scratch):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(8, 30)]
    links = spark.createDataFrame([*path, *star, (500, 499), (3, 3)], "a long, b long")
    got = {r.node: r.component for r in components(links, scratch).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)} | {499: 499, 500: 499}


# ---- nearest neighbours
def test_neighbours_against_brute_force(spark, scratch):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((600, 24)).astype(np.float32)
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, []), (905, [1.0, 2.0]), (906, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("dim", F.lit("clash"))
    index = nearest.build_index(table, scratch, block_rows=150)
    got: dict[int, list] = {}
    for r in nearest.search(index, table.where("vec_id % 20 = 0 or vec_id > 900"), 10, block_rows=16).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.pop(905) == [(906, 4.0)] and got.pop(906) == [(905, 4.0)]
    assert sorted(got) == list(range(0, 600, 20))
    hits = 0
    for query, found in got.items():
        scores = vectors.astype(float) @ vectors[query].astype(float)
        best = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != query][:10]
        assert np.allclose([s for _, s in found], scores[[i for i, _ in found]]) and len(found) == 10
        hits += len({i for i, _ in found} & set(best))
    assert hits >= 0.97 * 10 * len(got)
    assert [i for i, _ in got[100]] == list(range(101, 111))


# ---- repeated lines
def test_repeated_line_chunks_are_removed_once(spark, scratch):
    passage = [" ".join(prose(i, 6)) for i in range(30)]
    rows = [
        (1, "\n".join(["top"] + passage)),
        (2, "\n".join(["other start", "second line"] + passage + ["end"])),
        (3, "a\nb\n\nc"),
        (4, None),
        (5, ""),
        (6, "\n\n\n"),
        (7, "\n\n\n"),
        (8, "\n".join(["\n", *passage, ""])),
        (9, "\n".join(["x", *passage[7:9], "y", passage[3], "z"])),
        (10, "same id"),
        (10, "\n".join(["u", "v", *passage[:2]])),
        (10, "k\nl\nm\nn"),
        (None, "\n".join(passage)),
    ]
    docs = spark.createDataFrame(rows, DOCS).select("*", F.length("text").alias("n_chars"), F.lit("clash").alias("cuts"))
    got = {(r.doc.doc_id, r.doc.text): (r.text, r.removed) for r in line_chunks.without_repeated_chunks(docs, scratch).collect()}
    changed = {rows[1]: ("other start\nsecond line\nend", 30), rows[7]: ("\n\n", 30), rows[8]: (f"x\ny\n{passage[3]}\nz", 2), rows[10]: ("u\nv", 2)}
    assert got == {row: changed.get(row, (row[1], 0)) for row in rows}
    stage = line_chunks.drop_repeated_chunks(docs, f"{scratch}-stage")
    assert stage.columns == docs.columns and stage.count() == len(rows) - 1 and stage.where("doc_id = 8").count() == 0
    assert stage.where("doc_id = 2 and n_chars = length(text)").count() == 1


def test_removed_lines_equal_brute_force(spark, scratch):
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choices(["a", "b", "c", "d", "e e", "", " ", *map(str, range(30))], k=rng.randint(1, 25)))) for i in range(60)]
    rows += [(60, "r\n" * 5 + "end"), (61, rows[0][1])]
    first: dict[tuple, tuple] = {}
    expected = {}
    for i, text in rows:
        lines = text.split("\n")
        filled = [k for k, x in enumerate(lines) if x.strip()]
        gone: set[int] = set()
        for a, b in zip(filled, filled[1:], strict=False):
            doc, end = first.setdefault((lines[a], lines[b]), (i, b))
            if doc != i or a > end:
                gone |= set(range(a, b + 1))
        expected[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    assert {r.doc.doc_id: (r.text, r.removed) for r in line_chunks.without_repeated_chunks(docs, scratch).collect()} == expected
    assert expected[60] == ("r\nr\nend", 3)


def test_equal_chunks_are_cut_at_the_same_lines_wherever_they_stand(spark, scratch):
    passage = [" ".join(prose(i, 6)) for i in range(40)]
    rows = [(1, "\n".join(["a", *passage])), (2, "\n".join(["b", "", "c", *passage, "d"])), (3, None), (4, "\n \n")]
    chunks = spark.createDataFrame(rows, DOCS).select(
        "doc_id", F.xxhash64("text").alias("version"), F.inline(line_chunks.line_chunks(F.col("text")))
    )
    texts: dict[int, list[str]] = {}
    for r in sorted(chunks.collect(), key=lambda r: (r.doc_id, r.place)):
        texts.setdefault(r.doc_id, []).append(r.text)
    assert {i: "\n".join(t) for i, t in texts.items()} == {1: rows[0][1], 2: rows[1][1].replace("\n\n", "\n")}
    shared = [t for t in texts[2] if t in texts[1]]
    assert len(shared) >= len(texts[1]) - 2 > 3
    lines = rows[1][1].split("\n")
    found = {"\n".join(lines[r.place : r.next + 1]) for r in line_chunks.equal_chunks(chunks, scratch).where("doc_id = 2").collect()}
    assert found == {t for t in shared if "\n" in t}
    assert line_chunks.equal_chunks(chunks.where("doc_id = 1"), f"{scratch}-one").count() == 0


# ---- repeated passages
def test_pasted_passages_are_cut_at_their_offsets(spark, scratch):
    passage = " ".join(prose(1, 70))
    rows = [(i, f"{' '.join(prose(10 + i, 20 + i))} é {passage} {' '.join(prose(30 + i, 25))}") for i in range(5)]
    rows += [(8, " ".join(prose(99, 200))), (9, None), (10, ""), (None, passage)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("cuts", F.lit("clash"))
    found = repeated_passages.repeated_passages(docs, scratch)
    texts = dict(rows)
    spans = {r.doc_id: r for r in found.collect()}
    assert set(spans) == {1, 2, 3, 4}
    for i, r in spans.items():
        assert texts[i][r.start : r.end] in passage and r.end - r.start > len(passage) / 2 and r.first_doc_id == 0
    cleaned = {r.doc_id: r.text for r in repeated_passages.remove_passages(docs, found).collect()}
    assert cleaned[3] == texts[3][: spans[3].start] + texts[3][spans[3].end :]
    assert all(cleaned[i] == texts[i] for i in (0, 8, 9, 10, None))


# ---- source mixing
def fill(sizes: list[int], weights: list[float], total: float) -> list[float]:
    """Share out step by step: what a full source leaves over goes to the others by weight."""
    targets, full = [0.0] * len(sizes), set()
    while len(full) < len(sizes):
        left = total - sum(2 * sizes[i] for i in full)
        level = left / sum(w for i, w in enumerate(weights) if i not in full)
        targets = [2.0 * s if i in full else level * weights[i] for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if i not in full and targets[i] > 2 * s}
        if not over:
            break
        full |= over
    return [2.0 * s if i in full else t for i, (s, t) in enumerate(zip(sizes, targets, strict=True))]


def test_mix_meets_its_targets(spark, scratch):
    rng = random.Random(1)
    names = ["B", "a", "b", "é", None]
    rows = [(i, rng.choice(names[: 2 + i % 4]), " ".join(["w"] * rng.randint(0, 60))) for i in range(3000)] + [(9000, "a", None), (None, None, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("copy", F.lit("clash"))
    plan = mixing.mix_plan(docs, scratch).collect()
    sizes = [sum(len((t or "").split()) for _, s, t in rows if s == n) for n in names]
    expected = fill(sizes, [5, 2, 1, 5, 2], 1.5 * sum(sizes))
    for name, size, target in zip(names, sizes, expected, strict=True):
        own = [r for r in plan if r.source == name]
        assert {r.source_size for r in own} == ({size} if own else set())
        assert all(abs(r.target - target) < 1e-6 * (1 + target) for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target) <= 0.02 * target + 60
        assert all(0 <= r.copies <= 2 for r in own)
    mixed = mixing.mixed(docs, f"{scratch}-mixed")
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.mixed(docs.limit(0), f"{scratch}-none").count() == 0
