from pyspark.sql.functions import lit

import corpus_pipeline
from cupel.llm import queries
from cupel.session import materialize
from tests.compare import collect_rows, collect_values
from tests.llm.corpus import make_documents_table, mutate_text, prose, write_corpus


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    # The low-quality text and the email address are synthetic.
    dirty_texts = {
        300: prose(300).replace(" ", "$$$ "),
        301: None,
        302: "",
        303: prose(303, 40) + " " + prose(303, 40),
        304: prose(0).upper().swapcase(),
        305: mutate_text(prose(1), 0, 1),
        306: f"{prose(306)} someone@example.com",
    }
    table = make_documents_table(
        [*map(prose, range(300)), prose(5), *dirty_texts.values()],
        ids=[*range(300), 5, *dirty_texts],
    )
    corpus_dir = write_corpus(tmp_path, table, trusted=range(250))
    colliding_columns = {
        name: lit(name)
        for name in ("quality", "kept", "perplexity", "component_id", "pii", "n_tokens")
    }
    source_df = docs_df = queries.read_documents(spark, corpus_dir).withColumns(
        colliding_columns
    )

    for (name, stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [[300, 301, 302], [303], [5, 304, 305], []]
    ):
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.dtypes == source_df.dtypes
        assert (
            collect_values(
                previous_df.select("doc_id").exceptAll(docs_df.select("doc_id")),
                "doc_id",
            )
            == expected_dropped_ids
        )
    redacted_text = f"{prose(306)} [EMAIL]"
    assert collect_rows(docs_df.exceptAll(source_df), "doc_id", "text", "n_chars") == [
        (306, redacted_text, len(redacted_text))
    ]
    assert collect_values(
        corpus_pipeline.pack_batches(spark, docs_df, corpus_dir), "doc_id"
    ) == [*range(300), 306]


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_edge_case_corpus_packs_only_prose_with_at_least_ten_words(spark, odd_corpus):
    assert set(collect_values(corpus_pipeline.run(spark, odd_corpus), "doc_id")) == {
        13,
        14,
    }
