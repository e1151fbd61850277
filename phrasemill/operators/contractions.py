"""Restore apostrophes in contractions using a dictionary that maps ``bare`` to ``restored`` spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from phrasemill.operators.skew import join_lookup
from phrasemill.storage.scratch import materialize

MAX_INLINE_ENTRIES = 1_000


def restore_contractions(
    df: DataFrame, dictionary: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> DataFrame:
    """Replace each element of the ``words`` array found in the dictionary, and count the matches in ``replaced``.

    Matching ignores context: if the dictionary has that entry, every ``well`` becomes ``we'll``. A dictionary of up to
    ``max_inline`` entries is inlined as a map literal; a larger one is joined to the exploded words.
    """
    entries = dictionary.select("bare", "restored").take(max_inline + 1)
    if len(entries) > max_inline:
        return _restore_by_join(df, dictionary.select("bare", "restored"))
    spellings = dict(entries)
    keys = list(spellings)
    lookup = map_from_arrays(
        *(
            lit(items).cast("array<string>")
            for items in (keys, list(spellings.values()))
        )
    )
    # Map lookups are linear scans, so check the hash-based ``isin`` first.
    return df.withColumns(
        {
            "words": transform(
                "words",
                lambda word: when(word.isin(keys), lookup[word]).otherwise(word),
            ),
            "replaced": array_size(F.filter("words", lambda word: word.isin(keys))),
        }
    )


def _restore_by_join(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    with_row_id = materialize(
        df.withColumn("row_id", monotonically_increasing_id()), "words"
    )
    words = with_row_id.select("row_id", explode(array_distinct("words")).alias("bare"))
    lookups = (
        join_lookup(words, dictionary, "bare")
        .groupBy("row_id")
        .agg(map_from_entries(collect_list(struct("bare", "restored"))).alias("lookup"))
    )
    matches = transform("words", lambda word: try_element_at("lookup", word))
    output_cols = {
        "words": zip_with(matches, "words", lambda match, word: coalesce(match, word)),
        "replaced": array_size(array_compact(matches)),
    }
    return (
        with_row_id.join(lookups, "row_id", "left")
        .withColumns(output_cols)
        .drop("row_id", "lookup")
    )
