"""Run a corpus query and write its result, e.g. python -m phrasemill.llm jaccard_groups tables/ groups/"""

import argparse

from phrasemill.llm import queries
from phrasemill.session import build_session
from phrasemill.storage.tables import Table

QUERIES = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.language_mixtures,
        queries.licence_findings,
        queries.jaccard_groups,
        queries.embedding_groups,
        queries.repeated_passages,
        queries.best_segmentations,
        queries.packed_pieces,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="phrasemill.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("tables", help="the folder of Parquet tables")
    parser.add_argument("output", help="the folder to write to")
    options = parser.parse_args()
    spark = build_session()
    Table(spark, options.output).write(QUERIES[options.query](spark, options.tables))
