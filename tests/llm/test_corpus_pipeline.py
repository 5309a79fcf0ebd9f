"""The pipeline over a small folder of tables made for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n))


def test_every_stage_takes_effect(spark, scratch):
    item, lines = prose(900, 40), "\n".join(prose(i, 8) for i in range(800, 830))
    texts = {i: prose(i, 80) for i in range(200)}
    texts |= {i: f"{texts[i]} you zzgrumpf fool {prose(i, 9)}" for i in range(0, 200, 5)}  # made-up insults
    texts |= {201: texts[1], 202: texts[2] + " more", 203: f"{prose(203, 60)} {item} {prose(204, 9)}"}
    texts |= {i: f"{prose(i, 90)}\n{lines}\n{prose(i + 50, 90)}" for i in (210, 211)}
    texts |= {i: "\n".join(prose(k, 12) for k in range(700, 712)) for i in (220, 221)}
    rows = [(i, t, "en", f"src{i % 3}", len(t)) for i, t in texts.items()] + [(300, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.coalesce(F.col("text").contains("zzgrumpf"), F.lit(False)).cast("int").alias("toxic"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept, scratch).write.parquet(f"{scratch}/out/{name}")
        kept = spark.read.parquet(f"{scratch}/out/{name}")
        seen[name] = {r["doc_id"]: r["text"] for r in kept.select("doc_id", "text").collect()}
        assert kept.columns == docs.columns or name == "source_mix"
    clean = {i for i in range(200) if i % 5}
    assert clean <= set(seen["toxicity"]) and len(set(seen["toxicity"]) & set(range(0, 200, 5))) <= 2
    assert len(seen["line_dedup"][211]) < len(texts[211]) and seen["line_dedup"][210] == texts[210]
    assert seen["line_dedup"][220] == texts[220] and 221 not in seen["line_dedup"]  # a whole copy leaves no fragment
    assert not {201, 202} & set(seen["near_duplicates"]) and clean <= set(seen["near_duplicates"])
    assert set(seen["near_duplicates"]) - set(seen["decontamination"]) == {203}
    assert set(seen["source_mix"]) <= set(seen["decontamination"]) and kept.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
