import math
from collections import Counter

import numpy as np

from claimhouse.llm import embedding_dedup as module
from claimhouse.llm.embedding_dedup import SearchConfig, dedup_embeddings
from tests.llm.support import run_with_empty_input_check
from tests.support import make_df


def random_vector_with_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_recall_against_brute_force_with_cluster_much_larger_than_window(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(module, "BLOCK", 64)
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((1500, 32))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    neighbors = [
        random_vector_with_cosine(rng, base, 0.9801 if i % 2 else 0.9799)
        for i, base in enumerate(base_vectors[1:401])
    ]
    vectors = np.array(
        [
            *base_vectors,
            *neighbors,
            *(
                random_vector_with_cosine(rng, base_vectors[0], 0.993)
                for _ in range(300)
            ),
        ]
    )
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<double>, label int", *rows
    )
    result = (
        dedup_embeddings(embeddings_df, SearchConfig(window=4))
        .orderBy("vec_id")
        .toPandas()
    )

    true_link_counts = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1
    assert (result.n_links <= true_link_counts).all()
    assert result.n_links[1:401].sum() >= 0.95 * true_link_counts[1:401].sum() > 0
    assert result.n_links[-300:].sum() >= 0.98 * true_link_counts[-300:].sum()
    assert (
        set(result.component_id[-300:]) == {0}
        and (result.kept == (result.vec_id == result.component_id)).all()
    )
    assert SearchConfig().least_recall > 0.97


def test_handles_invalid_vectors_and_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    cases = [
        *(
            (100 + i, vector, "a", 0, 100 + i)
            for i, vector in enumerate(invalid_vectors * 2)
        ),
        (1, [1.0, 0.0], None, 0, 1),
        (2, [1.0, 0.0], None, 0, 2),
        (3, [1.0, 0.0], "b", 0, 3),
        (4, [1.0, 0.0, 0.0], "a", 0, 4),
        *[(6, [1.0, 0.0], "a", 3, 5)] * 2,
        (None, [1e300, 0.0], "a", 3, 5),
        (7, [1.0, 0.15], "a", 4, 5),
        (5, [1.0, 0.3], "a", 1, 5),
        (8, [-1.0, 0.0], "a", 0, 8),
    ]
    ddl = "vec_id long, embedding array<double>, label string, key string"
    result = run_with_empty_input_check(
        spark, ddl, [(*case[:3], "clash") for case in cases], dedup_embeddings
    )
    assert Counter(row[:3] for row in result) == Counter(
        (case[0], *case[3:]) for case in cases
    )
