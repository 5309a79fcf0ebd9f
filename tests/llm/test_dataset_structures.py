"""The dataset manifest, sequence packing and the conversation trie, against plain versions on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm import manifest, packing, prefix_trie
from barlake.llm.ranking import ranked

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tokenizer_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}"


def test_ranks_within_groups(spark, scratch):
    rows = [(g, k % 7 or None) for g in (None, "a", "b") for k in range({None: 3, "a": 200, "b": 1}[g])]
    got = ranked(spark.createDataFrame(rows, "g string, v int").repartition(5), "g", ["v"], scratch).collect()
    for g in (None, "a", "b"):
        mine = sorted((r for r in got if r.g == g), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(len(mine))) and {r.total for r in mine} == {len(mine)}
        values = [r.v or 0 for r in mine]
        assert values == sorted(values)


# ---- manifest
def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_sha(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def sides(levels: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    found = []
    for level in levels[:-1]:
        start = at // 8 * 8
        found.append((level[start:at], level[at + 1 : start + 8]))
        at //= 8
    return found


def lower_cased(text: str | None) -> str | None:
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected_audit(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    branches = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, row_sha(r, r[1]))) for x in langs}
    trees = {x: levels_of([row_sha(r, r[1]) for r in branches[x]]) for x in langs}
    trunk = levels_of([trees[x][-1][0] for x in langs])
    out = []
    for k, lang in enumerate(langs):
        for i, row in enumerate(branches[lang]):
            steps = sides(trees[lang], i) + sides(trunk, k)
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            node = row_sha(row, lower_cased(row[1]) if changed else row[1])
            for left, right in steps:
                node = sha(*left, node, *right)
            proof = sha(*[x for left, right in steps for x in left + right])
            out.append((row[0], row_sha(row, row[1]), trees[lang][-1][0], trunk[-1][0], proof, node, node == trunk[-1][0]))
    return sorted(out, key=str)


def write_docs(spark, scratch: str, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, DOCS).withColumns({"leaf": F.lit("clash"), "branch": F.lit(1)})
    docs.repartition(4).write.parquet(f"{scratch}/documents.parquet")


def test_manifest_equals_plain_version(spark, scratch):
    rows = [(i, f"Text {i} É", "de" if i % 90 else "fr", "s", i) for i in range(620)]  # one branch of two blocks
    rows += [(700, None, None, None, None), (701, "", None, "Ä", 0), (None, "No id", "x", "s", 1), (None, "Nor this", "x", "s", 1)]
    rows += [(800 + i, "A", f"lang{i:02d}", "s", 1) for i in range(12)] + [(900, "Twice", "de", "s", 1)] * 2
    write_docs(spark, scratch, rows)
    got = sorted(map(tuple, manifest.audit_lower_cased_copy(spark, scratch).collect()), key=str)
    assert got == expected_audit(rows)


def test_manifest_of_one_row_and_of_none(spark, scratch):
    for name, rows in (("one", [(1, "abc", "en", "s", 3)]), ("none", [])):
        write_docs(spark, f"{scratch}/{name}", rows)
        assert list(map(tuple, manifest.audit_lower_cased_copy(spark, f"{scratch}/{name}").collect())) == expected_audit(rows)


# ---- packing
def test_ids_equal_the_tokenizers_library():
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    encoder, library = packing.TextEncoder(definition), Tokenizer.from_str(definition)
    rng = random.Random(4)
    texts = ["", " ", "a  b\n\n c", "x<|endoftext|> y", "don't", "\r\n\t a", " " * 1_200_000 + "x", "é" * 9000]
    texts += ["".join(chr(rng.choice([32, 10, rng.randrange(1, 0xD7FF)])) for _ in range(40)) for _ in range(2000)]
    for text in texts:
        assert encoder.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, scratch):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choices(["alpha", "beta", "gamma"], k=rng.choice([0, 3, 9, 20, 40, 80, 200, 330, 600, 5000]))) for i in range(300)}
    texts |= {300: None, 301: "", 302: " the" * 1023, 303: " the" * 1024, 304: " the" * 2047}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string").withColumn("length", F.lit("clash")).repartition(6)
    rows = packing.pack(docs, tokenizer_file(), scratch).collect()
    library = Tokenizer.from_file(tokenizer_file())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        pieces[r.id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for k, p in enumerate(pieces[i]):
            assert (p.piece, p.start, p.ids_crc32) == (k, at, zlib.crc32(ids[at : at + p.length].tobytes()))
            assert p.length == 1024 or k == 0
            at += p.length
        assert at == len(ids)
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 1024 + 1
    assert packing.pack(docs.limit(0), tokenizer_file(), f"{scratch}-none").count() == 0


def test_configurations_beat_best_fit_on_awkward_lengths():
    # Three pieces of a third each fill a sequence; taken longest first, only two fit together.
    counts = {345: 3000, 330: 3000, 349: 3000}
    assert packing.best_plan(counts, 1024).sequences < 3050 < packing.Plan(counts, 1024, 1, 1.0).sequences
    few = packing.best_plan({7: 1}, 1024)
    assert few.sequences == 1 and few.runs == [(7, 0, 1, 0, 0)]


# ---- conversation trie
def expected_trie(rows: list[tuple]) -> list[tuple]:
    talks = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members, children = defaultdict(list), defaultdict(set)
    new = {}
    for c, turns in talks.items():
        h = zlib.crc32(str(c).encode()) % 9
        new[c] = tuple(talks.get(c - c % 5, [])[:h] + turns[h:])
        for d in range(len(new[c]) + 1):
            members[new[c][:d]].append(c)
            if d:
                children[new[c][: d - 1]].add(new[c][:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[x] for x in children[node])
    out = []
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(new[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(found), len(node), parent, len(found), len(children[node]), leaves[node], saved[node], sha(ends)))
    return sorted(out, key=str)


def test_trie_equals_plain_version(spark, scratch, monkeypatch):
    # Made-up talks: a common opening, one long talk, repeated turn numbers, nulls and ids without turns of their own.
    rng = random.Random(6)
    rows = [(c, t, "user" if t % 2 else None, rng.choice(["hi", "ho", "é"])) for c in range(0, 90) for t in range(rng.choice([1, 2, 9]))]
    rows += [(100, t, "user", "same") for t in range(70)] + [(101, t, "user", "same") for t in range(50)]
    rows += [(7, None, None, None), (7, 0, "b", "x"), (7, 0, "a", "y"), (None, 1, "user", "lost"), (203, 0, "user", "gone")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("clash"))
    table.repartition(4).write.parquet(f"{scratch}/conversations.parquet")
    monkeypatch.setattr(prefix_trie, "STRETCH", 16)
    monkeypatch.setattr(prefix_trie, "MEMBERS", 3)
    turns, talks = prefix_trie.with_borrowed_openings(prefix_trie.numbered_turns(table, f"{scratch}/turns"))
    for limit in (15, 10_000):
        got = prefix_trie.prefix_trie(turns, talks, f"{scratch}/{limit}", limit).collect()
        assert sorted(map(tuple, got), key=str) == expected_trie(rows)


def test_trie_of_no_conversations(spark, scratch):
    spark.createDataFrame([], "conv_id long, turn long, role string, text string").write.parquet(f"{scratch}/conversations.parquet")
    assert prefix_trie.shared_openings(spark, scratch).count() == 0
