from pyspark.sql.functions import avg, expr, lit

from cupel.llm import queries
from cupel.llm.expected_sql import TEXT_COUNTS_SQL
from cupel.llm.quality_rules import (
    Threshold,
    with_quality_result,
    filter_by_quality_rules,
)
from tests.compare import get_query_plan, collect_rows, collect_values
from tests.llm.corpus import (
    assert_sql_columns_match,
    assert_no_python_udfs,
    make_documents_df,
    prose,
    words,
)


def test_counts_match_reference_sql(spark, any_corpus):
    assert_sql_columns_match(
        queries.quality_rule_results(spark, any_corpus), TEXT_COUNTS_SQL, any_corpus
    )


def test_each_rule_flags_only_its_own_violation(spark):
    # All of these low-quality texts are synthetic.
    failing_text_by_rule = {
        "too_short": prose(1, 9),
        "repeated_passages": prose(2, 60) + " " + prose(2, 20),
        "word_length": " ".join(word * 9 for word in words(3, 40)),
        "symbols": prose(4).replace(" the ", " the ### "),
        "few_stop_words": " ".join(word for word in words(5, 200) if len(word) > 3),
        "shouting": prose(6, 40).upper(),
        "repeated_lines": prose(7) + "\nhome" * 5,
        "bullet_lines": "\n".join(f"- {prose(seed, 12)}" for seed in range(8)),
        "cut_off_lines": "\n".join(f"{prose(seed, 12)}... " for seed in range(8)),
    }
    result_rows = (
        with_quality_result(
            make_documents_df(spark, [*failing_text_by_rule.values(), prose(8)])
        )
        .orderBy("doc_id")
        .select("quality.*")
        .collect()
    )
    assert [row.failed_rules for row in result_rows] == [
        *([name] for name in failing_text_by_rule),
        [],
    ]
    assert [row.kept for row in result_rows] == [False] * len(failing_text_by_rule) + [
        True
    ]


def test_threshold_is_inclusive(spark):
    filler = [f"w{number}" for number in range(40)]
    texts = [" ".join([*"abcde", *filler[:count], *"abcde"]) for count in (40, 39)]
    rule = Threshold("repeats", "n_repeat_words", per="n_words", at_most=0.2)
    assert collect_values(
        filter_by_quality_rules(make_documents_df(spark, texts), [rule]), "doc_id"
    ) == [0]


def test_skips_stop_word_rule_for_languages_without_stop_word_list(spark):
    text = " ".join(word for word in words(5, 200) if len(word) > 3)
    for lang in (None, "fi"):
        result_df = with_quality_result(make_documents_df(spark, [text], lang=lang))
        assert collect_rows(result_df, "quality.n_stop_words", "quality.kept") == [
            (None, True)
        ]


def test_filter_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    texts = [prose(1), prose(1), prose(2), None]
    docs_df = make_documents_df(spark, texts, ids=[1, 1, None, 3]).withColumn(
        "quality", lit("mine")
    )
    assert collect_rows(filter_by_quality_rules(docs_df), "doc_id", "quality") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert with_quality_result(docs_df).columns == docs_df.columns


def test_rule_results_agree_with_quality_labels(spark, medium_dir):
    labelled_df = queries.quality_rule_results(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    grouped_by_label = labelled_df.filter("quality = 0 OR NOT base_failed").groupBy(
        "quality"
    )
    retention_rates = dict(grouped_by_label.agg(avg(expr("int(kept)"))).collect())
    assert retention_rates[0] < 0.02 and retention_rates[1] > 0.99


def test_plan_is_a_projection_that_splits_each_text_once(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    report_df = with_quality_result(docs_df).select("quality.*")
    assert_no_python_udfs(report_df)
    for df in (
        report_df,
        filter_by_quality_rules(docs_df),
        queries.quality_rule_results(spark, small_dir),
    ):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1
    assert "Exchange" not in get_query_plan(report_df)
