from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_run_ends_with_ids(spark, docs, sf_small):
    kept = docs
    for name, stage in STAGES[:-1]:
        kept = stage(spark, kept, sf_small)
        assert kept.columns == docs.columns, name
    found = run(spark, sf_small)
    assert 0 < found.count() < 200 and found.columns == ["doc_id", "ids", "decoded"]
