import random
from itertools import combinations

import numpy as np
import pytest

from rostermend.llm.jaccard_join import JaccardJoin
from rostermend.llm.minhash import MinHasher, posterior_tail_probability
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, collect_records, split_words
from tests.support import to_multiset, column


def apply_random_word_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(1000)}"
    return " ".join(words)


def generate_similar_texts():
    """Generate clusters with similarities above and below each threshold, plus one long chain."""
    rng = random.Random(1)
    texts = [
        apply_random_word_edits(rng, generate_text(n % 12, 120), rng.randint(0, 5))
        for n in range(100)
    ]
    texts += [
        apply_random_word_edits(rng, generate_text("hot", 150), rng.randint(0, 3))
        for _ in range(500)
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    return texts


def compute_expected_pairs(texts, threshold):
    shingles = [set(zip(*(split_words(text)[i:] for i in range(5)))) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    scored = (
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in pairs
    )
    return [pair for pair in scored if pair[2] >= threshold]


def test_posterior_matches_beta_distribution_tail():
    grid = np.linspace(0, 1, 200_001)
    density = grid**20 * (1 - grid) ** 12
    tail = density[grid >= 0.8].sum() / density.sum()
    assert posterior_tail_probability(0.8, 20, 32) == pytest.approx(tail, rel=1e-3)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    hasher = MinHasher(0.8, 5, 1e-7)
    pairs = np.arange(400).reshape(-1, 2)
    for shift, expected_count in ((10, 200), (50, 0)):
        texts = [
            generate_text(n, 200).split()[start : start + 94]
            for n in range(200)
            for start in (0, shift)
        ]
        signatures = hasher.stack(
            [hasher.sign(" ".join(text).encode())[1] for text in texts]
        )
        assert len(hasher.prune(signatures, pairs)) == expected_count


@pytest.mark.parametrize(("threshold", "block_texts"), [(0.8, 512), (0.6, 16)])
def test_pairs_match_brute_force(spark, threshold, block_texts):
    texts = list(dict.fromkeys(generate_similar_texts()))
    actual = JaccardJoin(threshold, block_texts=block_texts).pairs(
        documents(spark, enumerate(texts))
    )
    assert to_multiset(actual) == to_multiset(compute_expected_pairs(texts, threshold))


def test_connected_components_and_link_counts_match_brute_force_with_tiled_buckets(
    spark,
):
    texts = generate_similar_texts()
    component_ids, n_links = list(range(len(texts))), [0] * len(texts)
    for left, right, _ in compute_expected_pairs(texts, 0.8):
        n_links[left], n_links[right] = n_links[left] + 1, n_links[right] + 1
        min_id, max_id = sorted((component_ids[left], component_ids[right]))
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    join = JaccardJoin(block_texts=20)
    docs = documents(spark, enumerate(texts))
    assert column(join.keep_first(docs), "doc_id") == sorted(set(component_ids))
    actual = join.classes(docs)
    expected = zip(range(len(texts)), component_ids, n_links)
    assert to_multiset(actual.select("doc_id", "class_id", "n_links")) == to_multiset(
        expected
    )


def test_large_near_duplicate_cluster_is_deduplicated_without_tiling(
    spark, monkeypatch
):
    original_tiled = JaccardJoin._tiled
    row_counts = []

    def tiled_spy(join, members):
        row_counts.append((tiles := original_tiled(join, members)).count())
        return tiles

    monkeypatch.setattr(JaccardJoin, "_tiled", tiled_spy)
    docs = documents(
        spark, [(n, f"{generate_text('page', 100)} number {n}") for n in range(3000)]
    )
    assert column(JaccardJoin(block_texts=200).keep_first(docs), "doc_id") == [0]
    assert row_counts == [0]


def test_handles_edge_case_rows(spark):
    words = generate_text("edge", 9).split()
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:8])),
        (3, "too short"),
        (4, " too\tshort "),
        (5, "Too short"),
        (None, "too short"),
        (6, generate_text("long", 29_000)),
        (7, ""),
        *corpus.make_edge_case_rows(100),
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, rows), "Class_Id", "n_links", "first"
    )
    actual = collect_records(JaccardJoin().classes(docs))
    corpus.assert_columns_preserved(actual)
    assert len(actual) == len(rows)
    assert all(r["class_id"] == r["doc_id"] for r in actual if not r["n_links"])
    assert to_multiset(
        (r["doc_id"], r["class_id"], r["n_links"]) for r in actual if r["n_links"]
    ) == to_multiset(
        [
            (1, 1, 1),
            (2, 1, 1),
            (3, 3, 2),
            (4, 3, 2),
            (None, 3, 2),
            (6, 6, 1),
            (104, 6, 1),
        ]
        + [(110, 110, 1)] * 2
    )
