from hashlib import sha256

import corpus_pipeline
from tests.llm.corpus import create_documents_df, generate_prose, write_corpus
from wardbook.llm.inputs import read_table
from wardbook.sources.scratch import written


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    clean_texts = {doc_id: generate_prose(doc_id, 150) for doc_id in range(40)}
    # The low-quality text and the credential are synthetic test data.
    dirty_texts = {
        100: "too short",
        101: "!! ".join(generate_prose(101, 300).upper().split()),
        102: clean_texts[3],
        103: clean_texts[4].replace(" ", "\n"),
        104: f"{generate_prose(104, 100)} {generate_prose(500, 30)}",
        105: f"{generate_prose(105, 150)} password=hunter2222 {generate_prose(106, 20)}",
    }
    corpus_dir = write_corpus(
        tmp_path,
        (clean_texts | dirty_texts).items(),
        [(n, 1) for n in range(20)],
        [(1, generate_prose(500, 30))],
    )
    source_df = docs = read_table(spark, corpus_dir, "documents")
    remaining_ids = set(clean_texts | dirty_texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102, 103}, {104}, set()]
    ):
        docs, remaining_ids = (
            written(stage(spark, docs, corpus_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == source_df.dtypes and sorted(
            row.doc_id for row in docs.collect()
        ) == sorted(remaining_ids)

    expected_texts = clean_texts | {
        105: dirty_texts[105].replace("hunter2222", "[REDACTED]")
    }
    digests = {
        row.doc_id: row.decoded_sha256
        for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert digests == {
        doc_id: sha256(text.encode()).hexdigest()
        for doc_id, text in expected_texts.items()
    }


def test_every_stage_handles_edge_case_rows(spark, odd_corpus, tokenizer_dir):
    docs = read_table(spark, odd_corpus, "documents")
    counts = [
        len(stage(spark, docs, odd_corpus).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert docs.count() == 20 and counts == [6, 16, 16, 20, 20]


def test_filters_preserve_arbitrary_columns_through_shuffle_join(
    spark, odd_corpus, at_scale
):
    docs = create_documents_df(spark, [(1, generate_prose(7, 50))] * 3).selectExpr(
        "*", "map(1, array(2)) AS `odd.name`"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert [tuple(row) for row in stage(spark, docs, odd_corpus).take(1)] == [
            (1, generate_prose(7, 50), {1: [2]})
        ]


def test_empty_corpus_returns_no_rows(spark, empty_corpus, tokenizer_dir):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
