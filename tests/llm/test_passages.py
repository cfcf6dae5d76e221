import random

import corpus_pipeline
from claimhouse.llm.queries import read_table
from tests.llm.support import random_words
from tests.llm.test_corpus_pipeline import write_corpus


def test_drops_documents_with_partial_benchmark_overlap(spark, tmp_path):
    rng = random.Random(0)
    clean_text, *benchmark_lines = (
        " ".join(random_words(rng, count)) for count in (60, 40, 13, 30, 7, 7)
    )
    leaks_by_doc = {
        1: [],
        2: benchmark_lines[1:2],
        3: benchmark_lines[3:],
        4: benchmark_lines[4:],
        5: benchmark_lines,
    }
    corpus_dir = write_corpus(
        tmp_path,
        {
            doc_id: "\n".join([clean_text, *lines])
            for doc_id, lines in leaks_by_doc.items()
        },
        "\n".join(benchmark_lines),
    )
    decontaminated_df = corpus_pipeline.remove_benchmark_leaks(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert {row.doc_id for row in decontaminated_df.collect()} == {1, 4}
