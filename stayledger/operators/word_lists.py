"""Token lookups against a word list.

A word list is a table of `group` (e.g. a language), `word` and an integer `weight`. A small list is
inlined into the query as literals to avoid a shuffle. A large list is joined to the tokens instead,
with the same result. Both implementations generate SQL fragments for use inside higher-order array
functions.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    lit,
    map_from_entries,
    sha2,
    struct,
)

from stayledger.operators.joins import skew_join

MAX_INLINE_ENTRIES = 20_000
_WORDS_PER_MAP = 4

# Temporary column that `attach` may add. The caller is responsible for dropping it.
MATCHED_ENTRIES_COLUMN = "_listed"


class InlineWordList:
    """A word list inlined as SQL literals. Words contain only letters, so they need no escaping."""

    def __init__(self, entries: Iterable[tuple[str, str, int]]):
        self._weights: dict[str, dict[str, int]] = defaultdict(dict)
        for group, word, weight in sorted(entries):
            self._weights[group][word] = weight
        self.groups = list(self._weights)

    def attach(self, df: DataFrame, tokens_column: str) -> DataFrame:
        """Return `df` unchanged, since inline lookups need no extra column."""
        return df

    def contains(
        self, word: str, groups: Sequence[str], unless: Sequence[str] = ()
    ) -> str:
        """Return SQL that tests whether `word` is in any of `groups` and none of `unless`."""
        matching_words = sorted(self._words_of(groups) - self._words_of(unless))
        return (
            f"{word} IN ({', '.join(map(repr, matching_words))})"
            if matching_words
            else "false"
        )

    def weight(self, word: str, group: str) -> str:
        """Return SQL for the weight of `word` in `group`, or null if it is absent."""
        # Spark map lookups are linear scans, so hash the words into many small maps.
        buckets = [{} for _ in range(len(self._weights[group]) // _WORDS_PER_MAP + 1)]
        for entry_word, weight in self._weights[group].items():
            buckets[zlib.crc32(entry_word.encode()) % len(buckets)][entry_word] = weight
        maps_sql = f"from_json('{json.dumps(buckets)}', 'array<map<string, bigint>>')"
        return f"get({maps_sql}, int(crc32(binary({word})) % {len(buckets)}))[{word}]"

    def shortest(self, group: str) -> int:
        """Return a lower bound on the length of the words in `group`."""
        return min(map(len, self._weights[group]), default=1)

    def _words_of(self, groups: Sequence[str]) -> set[str]:
        return {word for group in groups for word in self._weights[group]}


class JoinedWordList:
    """A join-based word list of any size. Each row gets only the entries that occur in its text."""

    def __init__(self, entries_df: DataFrame):
        self.groups = sorted(
            row.group for row in entries_df.select("group").distinct().collect()
        )
        group_index = array_position(lit(self.groups), col("group")) - 1
        weights = map_from_entries(collect_set(struct(group_index, "weight")))
        self._weights = entries_df.groupBy("word").agg(weights.alias("weights"))

    def attach(self, df: DataFrame, tokens_column: str) -> DataFrame:
        """Add `MATCHED_ENTRIES_COLUMN`, a map of the entries found in the `tokens_column` array."""
        keyed_df = df.withColumn("_digest", sha2(concat_ws(" ", tokens_column), 256))
        tokens_df = keyed_df.select(
            "_digest", explode(tokens_column).alias("word")
        ).distinct()
        matches_df = (
            skew_join(tokens_df, self._weights, ["word"])
            .groupBy("_digest")
            .agg(
                map_from_entries(collect_list(struct("word", "weights"))).alias(
                    MATCHED_ENTRIES_COLUMN
                )
            )
        )
        return skew_join(keyed_df, matches_df, ["_digest"], "left").drop("_digest")

    def contains(
        self, word: str, groups: Sequence[str], unless: Sequence[str] = ()
    ) -> str:
        """Return SQL that tests whether `word` is in any of `groups` and none of `unless`."""
        in_groups_sql = " OR ".join(
            ["false", *(f"{self.weight(word, g)} IS NOT NULL" for g in groups)]
        )
        return (
            f"(({in_groups_sql}) AND NOT {self.contains(word, unless)})"
            if unless
            else f"({in_groups_sql})"
        )

    def weight(self, word: str, group: str) -> str:
        """Return SQL for the weight of `word` in `group`, or null if it is absent."""
        return f"{MATCHED_ENTRIES_COLUMN}[{word}][{self.groups.index(group) if group in self.groups else -1}]"

    def shortest(self, group: str) -> int:
        """Return a lower bound on the length of the words in `group`."""
        return 1


WordList = InlineWordList | JoinedWordList


def build_word_list(
    entries_df: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> WordList:
    """Build an inline word list for up to `max_inline` valid entries, or a join-based one for more."""
    valid_df = entries_df.select("group", "word", "weight").filter(
        col("word").rlike(r"^[a-z]+\z")
    )
    rows = valid_df.limit(max_inline + 1).collect()
    return InlineWordList(rows) if len(rows) <= max_inline else JoinedWordList(valid_df)
