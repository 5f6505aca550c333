"""The corpus pipeline over the small tables: what each stage keeps, and what the last returns."""

import sys
from pathlib import Path

import sentencepiece

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline
from voxelframe.llm import sentencepiece_codec


def test_stages_take_effect(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    docs = source = spark.read.parquet(f"{root}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, root)
        found.write.parquet(f"{scratch}/{len(counts)}")
        docs = spark.read.parquet(f"{scratch}/{len(counts)}")
        counts.append(docs.count())
        if len(counts) < len(corpus_pipeline.STAGES):
            assert docs.columns == source.columns
            before = docs
    assert 0 < counts[1] < counts[0] < source.count() and counts[2] == counts[1] and counts[4] == counts[3]
    library = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_codec.read_model())
    texts = {r["doc_id"]: r["text"] for r in before.collect()}
    assert all(r["ids"] == library.encode(texts[r["doc_id"]]) for r in docs.limit(20).collect())
    assert corpus_pipeline.run(spark, root).count() == counts[4]
