"""Set membership tests on a large table's ids that avoid shuffling the table where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from likeminded import settings
from likeminded.operators.skew import salted_lookup_join

# Size of one bitmap block (64 consecutive ids) in a broadcast hash table.
_BITMAP_BLOCK_BYTES = 56


class IdSet:
    """The set of values in ``column``. Integer ids are broadcast as a bitmap if small enough."""

    def __init__(self, df: DataFrame, column: str):
        self._ids = df.select(F.col(column).alias("id"))
        self._bits = None
        if _is_integral_column(df, column):
            blocks = self._ids.groupBy(F.expr("shiftright(bigint(id), 6) AS _stretch"))
            bitmap = blocks.agg(F.expr("bit_or(shiftleft(1L, int(id & 63))) AS _bits"))
            if bitmap.count() * _BITMAP_BLOCK_BYTES <= settings.get_max_broadcast_bytes(
                df.sparkSession
            ):
                self._bits = F.broadcast(bitmap)

    def mark(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether each row's ``key`` is in the set."""
        if not self._is_at_hand(df, key):
            flags = self._ids.distinct().selectExpr(
                f"id AS {key}", f"true AS {flag_col}"
            )
            flagged = salted_lookup_join(df, flags, key, "left").fillna(
                {flag_col: False}
            )
            return flagged.select(*df.columns, flag_col)
        is_member = f"coalesce(getbit(_bits, int({key} & 63)) = 1, false) AS {flag_col}"
        return (
            df.withColumn("_stretch", F.expr(f"shiftright(bigint({key}), 6)"))
            .join(self._bits, "_stretch", "left")
            .selectExpr(*df.columns, is_member)
        )

    def keep(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is in the set."""
        return self.mark(df, key, "_found").where("_found").drop("_found")

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Apply :meth:`keep` if it needs no shuffle; otherwise return ``df`` unfiltered."""
        return self.keep(df, key) if self._is_at_hand(df, key) else df

    def _is_at_hand(self, df: DataFrame, key: str) -> bool:
        return self._bits is not None and _is_integral_column(df, key)


def _is_integral_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)
