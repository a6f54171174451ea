"""Document keys that let results be shuffled without the text and joined back to the input."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.fields import unique_column_name
from curbline.llm.stages import broadcast_or_shuffle_join, stage
from curbline.scratch import Measured

KEY_COLUMNS = ["id", "variant"]

_MAX_ID = 2**63 - 1


def id_sort_key(column: str = "doc_id") -> Column:
    """Convert an ID to a non-null bigint sort key, with null IDs sorting last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_MAX_ID))


def row_sort_key(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, into a deterministic sort key."""
    quoted_cols = (f"`{name.replace('`', '``')}`" for name in df.columns)
    return F.xxhash64(F.to_json(F.struct(*quoted_cols)))


@dataclass(frozen=True)
class Corpus:
    """Documents identified by the composite key (`id`, `variant`).

    The variant is 0 for unique IDs, so it adds no overhead to a compressed shuffle. For duplicate
    IDs it is a content hash. Rows with the same ID and content are treated as one document.
    """

    rows: DataFrame
    key: tuple[str, str]
    has_shared_ids: bool

    @classmethod
    def of(cls, docs: DataFrame, content_cols: Sequence[str] = ("text",)) -> "Corpus":
        """Assign a key to each document. Detecting duplicate IDs scans only the ID column."""
        key = id_col, variant_col = unique_column_name(docs, "id"), unique_column_name(
            docs, "variant"
        )
        keyed_df = docs.withColumn(id_col, id_sort_key())
        id_counts_df = keyed_df.groupBy(id_col).agg(F.count("*").alias(variant_col))
        duplicate_ids = stage(id_counts_df.where(F.col(variant_col) > 1))
        if not duplicate_ids.rows:
            return cls(
                keyed_df.withColumn(variant_col, F.lit(0).cast("long")), key, False
            )
        content_hash = F.xxhash64(*content_cols, *map(F.isnull, content_cols))
        joined_df = broadcast_or_shuffle_join(
            keyed_df, duplicate_ids, [id_col], "left", spread_by=content_cols
        )
        variant = F.when(F.col(variant_col).isNotNull(), content_hash).otherwise(0)
        return cls(joined_df.withColumn(variant_col, variant), key, True)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select `id`, `variant` and the given columns."""
        keys = (
            F.col(key_col).alias(name)
            for key_col, name in zip(self.key, KEY_COLUMNS, strict=True)
        )
        return self.rows.select(*keys, *columns)

    def distinct(self) -> "Corpus":
        """Deduplicate deterministically to one row per document."""
        if not self.has_shared_ids:
            return self
        row_number_col = unique_column_name(self.rows, "place")
        window = Window.partitionBy(*self.key).orderBy(row_sort_key(self.rows))
        ranked_df = self.rows.withColumn(row_number_col, F.row_number().over(window))
        return replace(
            self, rows=ranked_df.where(F.col(row_number_col) == 1).drop(row_number_col)
        )

    def among(self, keys: Measured) -> DataFrame:
        """Return the input rows whose document key is in `keys` (semi join)."""
        return self._join(keys.narrow(keys.frame.select(*KEY_COLUMNS)), "left_semi")

    def without(self, keys: Measured) -> DataFrame:
        """Return the input rows whose document key is not in `keys` (anti join)."""
        return self._join(keys.narrow(keys.frame.select(*KEY_COLUMNS)), "left_anti")

    def annotate(
        self, results: Measured, build_columns: Callable[[Column], dict[str, Column]]
    ) -> DataFrame:
        """Add columns derived from `results`, which must have at most one row per document.

        `build_columns` receives the document's result as a struct, or null if it has none.
        """
        result_col = unique_column_name(self.rows, "found")
        value_cols = results.frame.drop(*KEY_COLUMNS).columns
        packed_df = results.frame.select(
            *KEY_COLUMNS, F.struct(*value_cols).alias(result_col)
        )
        joined_df = self._join(results.narrow(packed_df), "left")
        return joined_df.withColumns(build_columns(F.col(result_col))).drop(result_col)

    def _join(self, table: Measured, how: str) -> DataFrame:
        renamed_df = table.frame.withColumnsRenamed(
            dict(zip(KEY_COLUMNS, self.key, strict=True))
        )
        joined_df = broadcast_or_shuffle_join(
            self.rows, table.narrow(renamed_df), self.key, how
        )
        return joined_df.drop(*self.key)
