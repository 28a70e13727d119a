import random

import corpus_pipeline
from habitscope.llm import decontamination, jobs, pii, quality
from tests.llm.samples import by_id


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, data_dir, tmp_path):
    # Made-up documents: clean ones, a near copy, junk, a leaked benchmark passage and an address.
    prose = lambda seed: " ".join("".join(random.Random(f"{seed}.{i}").choices("etaoinshrdlu", k=2 + i % 7)) for i in range(400))
    leak = " ".join(f"question{i}" for i in range(12))
    texts = {1: prose(1), 2: prose(2), 3: prose(1) + " end", 4: "buy now " * 200, 5: f"{prose(5)} {leak}", 6: f"{prose(6)} mail me@example.org", 7: None, 8: "short"}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, left = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        kept.append(sorted(by_id(left)))
    assert kept == [[1, 2, 3, 5, 6], [1, 2, 5, 6], [1, 2, 6], [1, 2, 6]]
    last = by_id(left)
    assert last[6]["text"].endswith("mail <email>") and last[6]["n_chars"] == len(last[6]["text"]) and last[1]["text"] == texts[1]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {1, 2, 6}


def test_run_over_tables(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    docs = jobs.table(spark, folder, "documents")
    good = {i for i, r in by_id(quality.score_quality(docs)).items() if r["kept"]}
    leaked = {i for i, r in by_id(decontamination.find_contamination(docs, jobs.table(spark, folder, "benchmark"))).items() if r["contaminated"]}
    assert found <= good - leaked and len(found) > 0.8 * len(good - leaked)
    assert pii.BASE_KINDS == ("email", "ip", "card", "phone")
