"""Bloom-style bitmap filter on hashed join keys that drops most unmatched rows before a shuffle."""

from collections.abc import Sequence

import numpy
import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.columns import to_aliased_columns
from tillbook.operators.portions import is_small
from tillbook.sources.scratch import materialize

_KEYS_PER_WORD = 2
# Caps the bitmap at 16 MB. Extra keys raise the false positive rate but cause no false negatives.
_MAX_WORDS = 1 << 21


def might_contain(build_df: DataFrame, build_hash: str, probe_hash: str) -> Column:
    """Test whether ``probe_hash`` is a ``build_hash`` in ``build_df``, allowing false positives."""
    num_words = min(build_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)

    def word_index(hash_expr: str) -> str:
        return f"int(pmod(shiftright({hash_expr}, 6), {num_words}))"

    def bit_mask(hash_expr: str) -> str:
        return f"shiftleft(1L, int({hash_expr} & 63))"

    by_word = build_df.groupBy(*to_aliased_columns(word=word_index(build_hash)))
    nonzero_words = by_word.agg(
        *to_aliased_columns(bits=f"bit_or({bit_mask(build_hash)})")
    ).toArrow()
    words = numpy.zeros(num_words, numpy.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitmap_table = pyarrow.table(
        {"words": pyarrow.ListArray.from_arrays([0, num_words], words)}
    )
    bitmap = materialize(build_df.sparkSession.createDataFrame(bitmap_table)).scalar()
    return (
        bitmap[expr(word_index(probe_hash))].bitwiseAND(expr(bit_mask(probe_hash))) != 0
    )


def prefilter_by_keys(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys may be in ``build_df``. An exact join must remove false positives."""
    key_hash = f"xxhash64({', '.join(keys)})"
    return (
        probe_df
        if is_small(probe_df)
        else probe_df.filter(might_contain(build_df, key_hash, key_hash))
    )
