"""Pack tokenized pieces into as few training sequences as possible without splitting them further.

A single packing plan is computed for the whole corpus from its length histogram, which has at most ``capacity``
rows. Each piece is then joined to the plan on its length and its rank among pieces of that length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from offblock.llm.packing_plan import Placement, plan_packing
from offblock.plans.lookups import join_lookup
from offblock.plans.ordering import with_bounded_running_totals
from offblock.plans.workspace import snapshot
from offblock.sources.tables import create_small_table

_PIECES_PER_SALT = 1_000_000
_MIN_SALTS = 16


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    n_groups: int = 512,
    large_fraction: float = 0.3,
) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns on the output of ``tokenize_into_pieces``.

    Only ``doc_id``, ``piece`` and ``length`` are required. Sequences are numbered from 0 and filled without
    gaps. The order of equal-length pieces is determined by their ids, so the result does not depend on
    partitioning. Empty input gives empty output. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``.
    """
    pieces = snapshot(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length")).alias(
        "valid_length"
    )
    histogram = dict(
        pieces.select(valid_length).groupBy("valid_length").count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = plan_packing(histogram, capacity, n_groups, large_fraction)
    plan = create_small_table(
        pieces.sparkSession,
        placements,
        ", ".join(f"{name} long" for name in Placement._fields),
    )

    ranked = _rank_within_lengths(pieces, max(histogram.values(), default=0))
    joined = join_lookup(ranked, plan, "length").withColumn(
        "step", col("rank") - col("first_rank")
    )
    return joined.filter((col("step") >= 0) & (col("step") < col("count"))).select(
        "row.*",
        (col("first_sequence") + expr("step div per_sequence")).alias("sequence_id"),
        (col("first_offset") + col("step") % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _rank_within_lengths(pieces: DataFrame, max_pieces_per_length: int) -> DataFrame:
    """Return each piece as ``row`` with its ``length`` and ``rank`` within that length, salting to avoid skew."""
    salt = pmod(
        xxhash64("doc_id", "piece"),
        lit(_MIN_SALTS + max_pieces_per_length // _PIECES_PER_SALT),
    )
    salted = pieces.select("length", salt.alias("salt"), struct("*").alias("row"))
    offsets = with_bounded_running_totals(
        salted.groupBy("length", "salt").count(), ["length"], ["salt"], col("count")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    ranked = join_lookup(
        salted.withColumn("place", local_rank), snapshot(offsets), ["length", "salt"]
    )
    return ranked.select(
        "row", "length", (col("preceding") + col("place") - 1).alias("rank")
    )
