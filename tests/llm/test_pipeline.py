"""Pipeline stages on repeated rows, shared and missing ids, and columns with the operators' own names."""

import corpus_pipeline as pipeline


def test_stages_keep_texts_of_odd_rows(spark):
    # made up for the test
    texts = ["one two three four five six " * 20, "seven eight nine ten eleven twelve " * 20, None, "a line � of its own", "naïve short text here"]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[3]), (None, texts[3]), (4, texts[2]), (5, texts[4])]
    names = ["kept", "copy", "size", "row", "n_removed", "taken", "class_id", "bad"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), *names) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    once = pipeline.keep_one_of_each_class(spark, docs, "")
    assert once.columns == docs.columns
    assert sorted(str(r.text) for r in once.collect()) == sorted(map(str, texts))
    cut = pipeline.cut_repeats(spark, once, "")
    assert cut.columns == docs.columns
    got = {r.text for r in cut.collect()}
    assert {None, texts[3], texts[4]} <= got and all(r.n_chars == (len(r.text) if r.text is not None else None) for r in cut.collect())
    mixed = pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r)[5:] for r in mixed.collect()} == {tuple(names)}
    for stage in (pipeline.keep_one_of_each_class, pipeline.cut_repeats, pipeline.mix):
        assert stage(spark, docs.limit(0), "").count() == 0
