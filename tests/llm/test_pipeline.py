"""The pipeline from documents to packed sequences, on made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_all_stages(spark, documents, scratch_dir):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(3, 9))) for _ in range(n))
    copy, shared = prose(80), prose(60)
    # Made-up abuse, address and passages.
    texts = [None, "", copy, copy, f"{prose(40)} {shared} {prose(40)}", f"{prose(40)} {shared} {prose(40)}", f"write to ann@example.org {prose(30)}"]
    texts += [f"{prose(30)} vile scum {prose(5)}" for _ in range(40)] + [prose(40) for _ in range(60)]
    root = os.path.join(scratch_dir, "corpus")
    documents(texts).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(7 <= i < 47)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, root).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["toxicity"]) == set(range(7)) | set(range(47, len(texts)))
    assert set(kept["near duplicates"]) == set(kept["toxicity"]) - {1, 3}
    assert [shared in kept["repeated passages"][i] for i in (4, 5)] == [False, False]
    assert kept["personal data"][6].startswith("write to <EMAIL> ")
    packed = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in packed} == set(kept["personal data"])
