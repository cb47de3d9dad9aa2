import corpus_pipeline


def test_all_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf001).columns == docs.columns, name
    rows = corpus_pipeline.run(spark, sf001).select("doc_id", "round_trip", "n_tokens").collect()
    assert 200 < len(rows) < docs.count() and all(r.round_trip for r in rows)


def test_own_columns_survive_every_stage(spark, sf0001):
    """Columns named like the results of a stage, null and repeated rows; no ``n_chars``."""
    text = "This text has its own words, and number {} tells it from any other, which has number {} or so. "
    rows = [(i, " ".join(text.format(i * k, i * i) for k in range(3, 9)), "s", "en") for i in range(30)]
    rows += [(40, None, None, None), (41, "", "s", None), rows[5], (42, rows[6][1], "s", "en")]
    docs = spark.createDataFrame([(*r, f"own {n}", 7, n, True) for n, r in enumerate(rows)],
                                 "doc_id long, text string, source string, lang string, score string, topic int, n_removed long, kept boolean")
    own = {r[4:] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.schema.names == docs.schema.names, name
        left = after.collect()
        assert left and {r[4:] for r in left} <= own, name
    assert all(r.round_trip for r in corpus_pipeline.encoded(spark, docs, sf0001).collect())
