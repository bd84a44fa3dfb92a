"""Every stage takes odd documents, keeps their columns, and hands on what it keeps."""

from __future__ import annotations

from random import Random

import corpus_pipeline

# Made-up texts: calm ones without repeats that every stage should keep, and shouting that none should.
WORDS = """river stone bridge garden winter letter market engine silver window harbour morning teacher village
orange candle mountain kitchen paper journey summer island doctor forest bottle corner blanket station
pepper castle carpet valley button shadow ladder pocket hammer saddle mirror basket meadow anchor barrel
cellar copper cotton curtain dinner feather ferry fiddle gallery ginger glacier hollow jacket kettle lantern
lemon marble needle orchard parcel pebble pigeon pillow planet quarry rabbit ribbon rocket sailor""".split()
PROSE = [" ".join(Random(i).sample(WORDS, 65)) + "." for i in range(6)]
SHOUTING = ["BUY $$$ NOW !!! " * n for n in (20, 30, 40, 50, 60, 70)]


def test_stages(spark, scratch, odd_documents):
    texts = [*PROSE, PROSE[0], *SHOUTING]
    made = spark.createDataFrame([(100 + i, t, "x", 1) for i, t in enumerate(texts)], odd_documents.schema)
    docs = odd_documents.unionByName(made)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(100 + i, int(i < len(PROSE) + 1)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name
        assert stage(spark, docs.limit(0), scratch).count() == 0, name
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    # Document 106 is a copy of 100.
    assert packed & set(range(100, 100 + len(texts))) == set(range(100, 106))
