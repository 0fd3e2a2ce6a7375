import os

from wearwatch.llm import queries


def test_result_columns(spark, data_root):
    """The columns that users of these jobs rely on come first, in this order and with these types."""
    folder = os.path.join(data_root, "sf0.001")
    expected = {
        queries.quality_rules: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                               "n_repeat_words bigint, base_failed boolean, kept boolean",
        queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
        queries.highest_scores: "query_id bigint, rank int, vec_id bigint, score bigint",
        queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        queries.source_mixing: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    }
    for job, columns in expected.items():
        found = ", ".join(f"{name} {kind}" for name, kind in job(spark, folder).dtypes)
        assert found.startswith(columns), job.__name__
