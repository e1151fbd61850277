"""Check naive Bayes score explanations against a reference that sorts each comment's terms."""

import math
import random
from collections import Counter

import pytest

from phrasemill.models.naive_bayes import PRIOR, explain_naive_bayes, explode_reasons
from phrasemill.operators.counting import count_terms
from phrasemill.plans.documents import fit_vocabulary
from tests.support import assert_same_rows, settings, create_df

# Likelihood ratio (class 1 / class 0) for each term. Includes ties and a neutral term, "e".
ODDS = {
    "a": 3.0,
    "b": 3.0,
    "c": 3.0,
    "d": 7.0,
    "e": 1.0,
    "f": 0.5,
    "g": 0.5,
    "h": 0.5,
    "i": 0.2,
}


@pytest.mark.parametrize(("places", "rows_per_batch"), [(3, 10_000), (2, 1)])
def test_explanations_list_top_contributing_terms_per_direction(
    spark, places, rows_per_batch
):
    rng = random.Random(4)
    documents = [None, [], ["e"], ["unheard"], ["a"] * 70_000]
    documents += [rng.choices(list(ODDS), k=rng.randrange(14)) for _ in range(80)]
    comments = create_df(
        spark, enumerate(documents), "id int, terms array<string>"
    ).coalesce(2)
    vocabulary = fit_vocabulary(count_terms(comments))
    likelihoods = [
        (term, odds / 32, 1 / 32, 1 / 32, odds / 32)
        for term, odds in (ODDS | {PRIOR: 9.0}).items()
    ]
    model = create_df(
        spark,
        likelihoods,
        "term string, glad_1 double, glad_0 double, sad_1 double, sad_0 double",
    )

    def get_expected_reasons(terms, power, sign):
        scored = [
            (term, count, power * count * math.log(ODDS.get(term, 1)))
            for term, count in Counter(terms).items()
        ]
        reasons = [
            (vocabulary.terms.index(term), count, contribution)
            for term, count, contribution in scored
            if sign * contribution > 0
        ]
        return sorted(
            reasons, key=lambda reason: (reason[2], reason[0]), reverse=sign > 0
        )[:places]

    expected = [
        (comment_id, task, direction, rank, *reason)
        for comment_id, terms in enumerate(documents)
        for task, power in (("glad", 1), ("sad", -1))
        for direction, sign in (("for", 1), ("against", -1))
        for rank, reason in enumerate(get_expected_reasons(terms, power, sign), 1)
    ]
    explain_args = model, vocabulary, ["glad", "sad"], places
    explained = explain_naive_bayes(
        vocabulary.vectorize(comments), *explain_args
    ).select("id", "reasons")
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        assert_same_rows(explode_reasons(explained, *explain_args), expected)
