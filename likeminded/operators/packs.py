"""A compact encoding for arrays of ids and values that are replicated many times in a shuffle.

Each entry is bit-packed into a 32-bit word: the low 24 bits of its id, and a one-byte dictionary
code for frequent value combinations. The encoding is lossless. Arrays with larger ids also store
the high bits, which are sorted and so compress well, and rare values are stored unencoded.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

_ID_BITS = 24
_ID_MASK = (1 << _ID_BITS) - 1
_CODES = range(-127, 128)
_RARE_CODE = -128
# Sample one in this many ids to estimate which values are most frequent.
_IDS_PER_SAMPLE = 64


class PackFormat:
    """Encoder and decoder for arrays of the ``id_col`` and ``value_cols`` columns of ``df``."""

    def __init__(self, df: DataFrame, id_col: str, value_cols: list[str]):
        self._member, self._values = id_col, value_cols
        self._id_type = df.schema[id_col].dataType
        self._is_number = isinstance(self._id_type, IntegralType)
        self._codes = (
            _find_frequent_values(df, id_col, value_cols)
            if value_cols
            else pa.table({})
        )
        self._frequent = None
        if self._codes.num_rows:
            self._frequent = F.broadcast(df.sparkSession.createDataFrame(self._codes))

    def gather(
        self, df: DataFrame, keys: list[str], transient_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Collect each key's rows into ``_pack``, an array of structs sorted by id.

        The structs also include ``transient_cols``, which :meth:`packed` omits.
        """
        code, low_bits = F.lit(_RARE_CODE), F.lit(0)
        if self._codes.num_rows == 1:
            # Compare directly: the values may be constants, which would leave no join key.
            (code_row,) = self._codes.to_pylist()
            conditions = [
                F.col(name).eqNullSafe(code_row[f"_frequent_{name}"])
                for name in self._values
            ]
            code = F.when(reduce(and_, conditions), code_row["_code"]).otherwise(code)
        elif self._frequent is not None:
            conditions = [
                F.col(name).eqNullSafe(F.col(f"_frequent_{name}"))
                for name in self._values
            ]
            df = df.join(self._frequent, conditions, "left")
            code = F.coalesce("_code", code)
        if self._is_number:
            low_bits = F.coalesce(
                F.col(self._member).bitwiseAND(_ID_MASK).cast("int"), low_bits
            )
        word = F.shiftleft(code, _ID_BITS).bitwiseOR(low_bits).alias("_word")
        entries = F.collect_list(
            F.struct(self._member, *self._values, *transient_cols, word)
        )
        return df.groupBy(keys).agg(F.sort_array(entries).alias("_pack"))

    def packed(self) -> list[Column]:
        """Return the encoded columns to shuffle in place of a ``_pack`` or a non-empty slice of it."""
        pack = F.col("_pack")
        words = pack["_word"]
        high_bits = pack[self._member]
        if self._is_number:
            first_id, last_id = (
                F.element_at(pack, index)[self._member] for index in (1, -1)
            )
            shifted = F.transform(
                high_bits, lambda x: F.shiftright(x.cast("long"), _ID_BITS)
            )
            high_bits = F.when(
                first_id.isNull() | (first_id < 0) | (last_id > _ID_MASK), shifted
            )

        def extract_rare_values(name: str) -> Column:
            return F.transform(
                pack, lambda entry: F.when(_is_rare(entry["_word"]), entry[name])
            )

        columns = [words.alias("_words"), high_bits.alias("_highs")]
        if self._values:
            rare_values = F.struct(
                *(extract_rare_values(name).alias(name) for name in self._values)
            )
            columns.append(
                F.when(_is_rare(F.array_min(words)), rare_values).alias("_rare")
            )
        return columns

    def unpack(self, packed_df: DataFrame) -> DataFrame:
        """Decode the :meth:`packed` columns to one row per entry, preserving rows with no entries."""
        exploded = packed_df.select(
            "*", F.posexplode_outer("_words").alias("_place", "_word")
        )
        word, position = F.col("_word"), F.col("_place")
        decoded_id = F.col("_highs")[position]
        if self._is_number:
            high_bits = F.when(F.isnull("_highs"), 0).otherwise(
                F.shiftleft(decoded_id, _ID_BITS)
            )
            decoded_id = high_bits.bitwiseOR(word.bitwiseAND(_ID_MASK)).cast(
                self._id_type
            )
        columns = {name: F.col("_rare")[name][position] for name in self._values}
        if self._frequent is not None:
            exploded = exploded.join(
                self._frequent, F.shiftright(word, _ID_BITS) == F.col("_code"), "left"
            )
            columns = {
                name: F.coalesce(f"_frequent_{name}", expr)
                for name, expr in columns.items()
            }
        columns = {self._member: decoded_id} | columns
        for name in set(columns) & set(packed_df.columns):
            columns[name] = F.coalesce(columns[name], name)
        replaced_cols = {"_words", "_highs", "_rare", *columns}
        return exploded.select(
            *(name for name in packed_df.columns if name not in replaced_cols),
            *(expr.alias(name) for name, expr in columns.items()),
        )


def _is_rare(word: Column) -> Column:
    return F.shiftright(word, _ID_BITS) == _RARE_CODE


def _find_frequent_values(
    df: DataFrame, id_col: str, value_cols: list[str]
) -> pa.Table:
    """Assign a ``_code`` to frequent value combinations. The choice affects only the encoded size."""
    sample = df.where(F.xxhash64(id_col) % _IDS_PER_SAMPLE == 0)
    counts = sample.groupBy(value_cols).agg(F.count("*").alias("_count"))
    frequent = (
        counts.orderBy(F.desc("_count"), *value_cols)
        .limit(len(_CODES))
        .select(value_cols)
        .toArrow()
    )
    renamed = frequent.rename_columns([f"_frequent_{name}" for name in value_cols])
    return renamed.append_column(
        "_code", pa.array(_CODES[: frequent.num_rows], pa.int32())
    )
