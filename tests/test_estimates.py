"""Tests that sketch estimates stay within their documented error bounds, using exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from phrasemill.plans import estimates
from phrasemill.plans.shared_sql import (
    UTC_MONTH,
    doc_term_counts,
    cleaned,
    ngram_rows,
    vocabulary,
)
from phrasemill.plans.vocabularies_sql import CORPUS
from tests.support import collect_sorted, sql_rows

NGRAMS = ngram_rows("forum_comments", f"{UTC_MONTH} AS utc_month")


@pytest.fixture(params=["large_tables", "odd_tables", "empty_tables"])
def folder(request):
    """Return each dataset's path. Only the large one has more distinct n-grams than the sketches can hold exactly."""
    return request.getfixturevalue(request.param)


def test_distinct_ngrams(spark, folder):
    sql = f"""
        SELECT coalesce(utc_month, 'all'), n, count(*), count(DISTINCT ngram) FROM {NGRAMS}
        GROUP BY n, ROLLUP (utc_month)"""
    exact = {row[:3]: row[3] for row in sql_rows(sql, folder)}
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted(estimates.approx_distinct_ngrams(spark, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_frequent_ngrams(spark, folder):
    sql = f"""
        SELECT n, ngram, count(*), sum(count(*)) OVER (PARTITION BY n) AS total FROM {NGRAMS}
        GROUP BY n, ngram QUALIFY count(*) * 10000 >= total"""
    allowed = {row[:2]: row[2:] for row in sql_rows(sql, folder)}
    required = {
        key for key, (count, total) in allowed.items() if count * 5_000 >= total
    }
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted(estimates.approx_frequent_ngrams(spark, folder))
    }
    assert required <= reported.keys() <= allowed.keys()
    for key, (estimate, total) in reported.items():
        assert (pytest.approx(estimate, abs=total / 10_000), total) == allowed[key]


def test_length_quantiles(spark, folder):
    sql = f"SELECT community, list_sort(list(len(terms))) FROM {cleaned('forum_comments')} GROUP BY community"
    lengths = dict(sql_rows(sql, folder))
    quantiles = collect_sorted(estimates.approx_length_quantiles(spark, folder))
    assert len(quantiles) == len({row[:2] for row in quantiles}) == 4 * len(lengths)
    for community, percentile, doc_count, estimate in quantiles:
        min_rank = bisect_left(lengths[community], estimate) + 1
        max_rank = bisect_right(lengths[community], estimate)
        rank_tolerance = 0.005 * doc_count + 1
        assert doc_count == len(lengths[community])
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= doc_count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_term_reach(spark, folder):
    sql = f"""
        WITH docs AS MATERIALIZED {CORPUS}
        SELECT term, documents, count(DISTINCT nullif(author, '[deleted]'))
        FROM docs JOIN {doc_term_counts("docs")} USING (doc) JOIN {vocabulary("docs")} USING (term) GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in sql_rows(sql, folder)}
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted(estimates.approx_term_reach(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    errors = [
        (abs(estimated[key] - author_count), author_count)
        for key, author_count in exact.items()
    ]
    assert all(error <= max(0.25 * author_count, 4) for error, author_count in errors)
    assert sum(
        error > max(0.1 * author_count, 2) for error, author_count in errors
    ) <= 0.01 * len(errors)
