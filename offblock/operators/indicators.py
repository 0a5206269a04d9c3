"""One-hot encoding of several columns into one sparse indicator vector."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from offblock.operators.dictionaries import (
    index_by_frequency,
    get_dictionary_sizes,
    encode,
    index_column,
    count_labels,
)


@dataclass(frozen=True)
class IndicatorEncoder:
    """One-hot encoder with one vector block per column and one slot per label, ordered by descending frequency.

    Null and unseen labels are encoded as an all-zero block. The labels stay in a DataFrame; only
    the block sizes are held on the driver.
    """

    dictionaries: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, rows: DataFrame, categories: Sequence[str]) -> "IndicatorEncoder":
        label_counts = count_labels(rows, categories)
        return cls(
            index_by_frequency(label_counts),
            get_dictionary_sizes(label_counts, categories),
        )

    @property
    def vector_size(self) -> int:
        return sum(self.sizes.values())

    def with_slots(self, rows: DataFrame) -> DataFrame:
        """Add ``<category>_slot``, the label's index in the full vector, or null for a null or unseen label."""
        offsets = accumulate(self.sizes.values(), initial=0)
        slots = {
            f"{name}_slot": col(index_column(name)) + offset
            for name, offset in zip(self.sizes, offsets)
        }
        return (
            encode(rows, self.dictionaries, list(self.sizes))
            .withColumns(slots)
            .select(*rows.columns, *slots)
        )

    def transform(
        self,
        rows: DataFrame,
        output_column: str = "indicators",
        leading: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``output_column``, an MLlib vector of any numeric ``leading`` columns followed by the one-hot blocks."""
        categories = [name for name, size in self.sizes.items() if size > 0]
        indexed = encode(rows, self.dictionaries, categories)
        levels = indexed.select(
            "*", *(_index_with_metadata(name, self.sizes[name]) for name in categories)
        )
        blocks = [f"{name}_block" for name in categories]
        one_hot_model = OneHotEncoder(
            inputCols=[f"{name}_level" for name in categories], outputCols=blocks
        ).fit(levels)
        assembler = VectorAssembler(
            inputCols=[*leading, *blocks], outputCol=output_column
        )
        return assembler.transform(one_hot_model.transform(levels)).select(
            *rows.columns, output_column
        )


def _index_with_metadata(category: str, size: int) -> Column:
    """Return a category's index with its cardinality as metadata, so MLlib does not scan to compute it.

    MLlib drops the last level from the vector, so an extra level is appended for null and unseen labels.
    """
    index = coalesce(index_column(category), lit(size)).cast("double")
    return index.alias(
        f"{category}_level",
        metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
    )
