import random

import corpus_pipeline
from gateline.sources.literals import literal_table
from tests.llm.corpus import replace_random_words, random_text

_TABLE_SCHEMAS = {
    "documents": """
        doc_id long, text string, lang string, source string, n_chars long, score int, row int""",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def run_pipeline(spark, data_dir, **tables):
    for name, schema in _TABLE_SCHEMAS.items():
        literal_table(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return corpus_pipeline.run(spark, data_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, output):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 12)
    clean_texts = [random_text(rng, 80) for _ in range(100)] + [
        random_text(rng, 60_000),
        "",
        None,
    ]
    texts = [
        f"{text}\nSubscribe now" if i < 20 else text
        for i, text in enumerate(clean_texts)
    ]
    texts += [
        clean_texts[0],
        replace_random_words(rng, clean_texts[50], 1),
        f"{random_text(rng, 40)} {benchmark_text}",
    ]
    # A made-up insult marks the toxic documents.
    texts += [
        f"{random_text(rng, 40)} nitwhack {random_text(rng, 40)}" for _ in range(30)
    ]
    documents = [
        (i, text, None, None, len(text or ""), 1, 2) for i, text in enumerate(texts)
    ]
    labels = [
        (i, None, int("nitwhack" in (text or ""))) for i, text in enumerate(texts)
    ]
    result_df = run_pipeline(
        spark,
        output,
        documents=[*documents, documents[60]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "score",
        "row",
        "epoch",
    ]
    expected = [
        (i, t, None, None, None if t is None else len(t), 1, 2, 0)
        for i, t in enumerate(clean_texts)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_empty_tables(spark, output):
    assert run_pipeline(spark, output).collect() == []
