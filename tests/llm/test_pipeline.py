import random

import corpus_pipeline
from tailback.storage.scratch import materialize
from tests.llm.corpora import frame, random_text, random_words

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM_SCHEMA = "item_id bigint, text string"


def write_tables(spark, data_dir, documents, items):
    frame(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(spark, items, ITEM_SCHEMA).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    lines = "\n".join(random_text(rng, 9) for _ in range(3))
    benchmark_text = random_text(rng, 20)
    article = random_text(rng, 200)
    unique_text = random_text(rng, 30)
    texts = {
        1: lines,
        2: article,
        3: f"{unique_text}\n{lines}",
        4: random_text(rng, 20_000),
        10: None,
        11: "",
        12: "404 - 500",
        20: lines,
        30: article,
        31: f"{article} more",
        40: f"{random_text(rng, 50)} {benchmark_text.upper()}",
    }
    rows = [(doc_id, text, "xx", "made up", 0) for doc_id, text in texts.items()]
    rows += [
        (5, random_text(rng, 9), None, None, None),
        rows[1],
        (None, "no id", "xx", None, 5),
    ]
    write_tables(spark, tmp_path, rows, [(1, benchmark_text), (2, None)])

    docs_df, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (input_df, docs_df)
        )
        dropped_ids[name] = input_ids - output_ids
        assert (
            name == "packing"
            or docs_df.dtypes == frame(spark, [], DOCUMENT_SCHEMA).dtypes[:5]
        )
    assert dropped_ids == {
        "language_id": {10, 11, 12},
        "line_dedup": {20, None},
        "near_duplicates": {30, 31},
        "decontamination": {40},
        "packing": set(),
    }
    retained = {row.doc_id: row for row in input_df.collect()}
    assert (retained[3].text, retained[3].n_chars, retained[5].lang) == (
        unique_text,
        len(unique_text),
        "xx",
    )


def test_language_filter_drops_unidentified_text_and_keeps_short_valid_text(spark):
    # Both languages and the invalid texts are synthetic.
    rng = random.Random(1)
    north = random_words(rng, 300, "abcdefg")
    south = random_words(rng, 300, "efghijk")

    def make_text(vocabulary, n_words):
        return " ".join(rng.choices(vocabulary, k=n_words))

    labelled = [(make_text(north, 5000), "north"), (make_text(south, 5000), "south")]
    mixed_text = f"{make_text(north, 52)} {make_text(south, 48)} {random_text(rng, 9)}"
    valid_texts = [north[0], make_text(south, 3), "Ox", mixed_text]
    invalid_texts = [
        random_text(rng, 200),
        "qwrt zxvm plqq",
        "это текст на другом языке",
        "漢字の文章です",
    ]
    texts = labelled + [(text, None) for text in valid_texts + invalid_texts]
    rows = [(doc_id, *pair, "made up", 0) for doc_id, pair in enumerate(texts)]
    docs_df = frame(spark, rows, DOCUMENT_SCHEMA)
    retained = sorted(corpus_pipeline.keep_identified(spark, docs_df, "").collect())
    assert [row.text for row in retained] == [
        text for text, _ in labelled
    ] + valid_texts
    assert [row.lang for row in retained[:4]] == ["north", "south"] * 2


def test_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
