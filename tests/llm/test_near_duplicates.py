import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cupel.llm import near_duplicates, queries
from cupel.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from cupel.llm.sketches import HashedSets, shingle_set
from tests.compare import collect_rows
from tests.llm.corpus import make_documents_df, mutate_text, prose, read_texts
from tests.llm.test_components import compute_reference_components


def shingles(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_duplicates_brute_force(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component_ids = compute_reference_components(
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if (intersection_size := len(shingle_sets[left] & shingle_sets[right]))
        and 100 * intersection_size
        >= 75 * len(shingle_sets[left] | shingle_sets[right])
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids.get(doc_id, doc_id),
            doc_id not in component_ids,
        )
        for doc_id in sorted(shingle_sets)
    ]


def assert_matches_brute_force(spark, texts):
    ids = random.Random(0).sample(range(10**6), len(texts))
    assert collect_rows(
        find_near_duplicates(make_documents_df(spark, texts, ids))
    ) == find_duplicates_brute_force(dict(zip(ids, texts)))


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_report_matches_brute_force(spark, any_corpus):
    assert collect_rows(
        queries.duplicate_groups(spark, any_corpus)
    ) == find_duplicates_brute_force(read_texts(any_corpus))


def test_handles_threshold_boundary_and_transitive_matches(spark):
    at_threshold = [
        make_numbered_words(f"a{case}n", 0, stop)
        for case in range(30)
        for stop in (79, 104)
    ]
    below_threshold = [
        make_numbered_words(f"b{case}n", 0, stop)
        for case in range(30)
        for stop in (78, 104)
    ]
    chain = [
        make_numbered_words("c", start, start + 104) for start in range(0, 400, 10)
    ]
    assert_matches_brute_force(
        spark, [*at_threshold, *below_threshold, *chain, chain[7].upper()]
    )


def test_handles_loose_clusters_and_shared_boilerplate(spark):
    cluster_texts = [
        mutate_text(prose(cluster, 150), seed, seed % 7)
        for cluster in range(4)
        for seed in range(1, 40)
    ]
    boilerplate_texts = [
        prose(9, 90) + " " + prose(100 + seed, 5 + seed % 40) for seed in range(120)
    ]
    assert_matches_brute_force(spark, cluster_texts + boilerplate_texts)


def test_two_large_similar_clusters_need_at_most_two_comparisons_per_distinct_text(
    spark, monkeypatch
):
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def count_and_verify_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify_pairs)
    original = prose(1, 200)
    variant = f"{prose(1, 165)} {prose(2, 35)}"
    texts = [
        *(mutate_text(original, seed, 4) for seed in range(1500)),
        *[original] * 1500,
    ]
    texts += [mutate_text(variant, seed, 1) for seed in range(2000, 2400)]
    cluster_sizes_df = (
        find_near_duplicates(make_documents_df(spark, texts))
        .groupBy("component_id")
        .count()
    )
    assert collect_rows(cluster_sizes_df) == [(0, 3000), (3000, 400)]
    assert sum(pair_counts) <= 2 * 1900


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = [
        prose(1),
        prose(1),
        mutate_text(prose(1), 0, 1),
        prose(1),
        None,
        None,
        prose(2),
    ]
    docs_df = make_documents_df(spark, texts, ids=[4, 4, 5, None, 6, 7, 8]).withColumns(
        {"kept": lit(False), "count": lit(9)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "kept", "count") == [
        (doc_id, False, 9) for doc_id in (None, 4, 6, 7, 8)
    ]


def test_doc_id_shared_by_two_texts_merges_their_clusters(spark):
    docs_df = make_documents_df(
        spark, [prose(1), prose(2), prose(1), prose(2)], ids=[1, 2, 3, 3]
    )
    assert collect_rows(find_near_duplicates(docs_df), "component_id") == [(1,)] * 4


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.none(), st.text("aAbÉé\u00a0 \n\x0b\x1c", max_size=40)), max_size=6
    )
)
def test_hashed_sets_preserve_shingle_set_size_and_equality(texts):
    hashed_sets = HashedSets.of(pa.array(texts, pa.string()), 5)
    exact_sets = list(map(shingles, texts))
    assert (
        hashed_sets.sizes.tolist()
        == list(map(len, exact_sets))
        == [len(shingle_set((t or "").encode(), 5)) for t in texts]
    )
    for left, right in combinations(range(len(texts)), 2):
        assert (hashed_sets.digests()[left] == hashed_sets.digests()[right]).all() == (
            exact_sets[left] == exact_sets[right]
        )


def test_sketches_are_dense_and_estimate_jaccard_similarity():
    assert len(set(HashedSets.of(pa.array(["one"]), 5).sketches(240)[0])) == 240
    for size in (3, 60, 3000):
        texts = [
            make_numbered_words(f"p{pair}n", start, start + size)
            for pair in range(100)
            for start in (0, size // 3)
        ]
        sketches = HashedSets.of(pa.array(texts), 1).sketches(240)
        jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
        assert abs(
            jaccard_estimates.mean() - 0.5
        ) < 0.01 and jaccard_estimates.std() < 1.2 * np.sqrt(0.25 / 240)
