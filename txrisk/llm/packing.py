"""Best-fit bin packing of document pieces into training sequences, using an island-model genetic algorithm.

A full-length piece forms its own sequence. The rest are ranked by length and assigned round-robin to shards,
so every shard has the corpus's length distribution and packs about as well as the whole corpus would. Adjacent
shards then often hold identical lengths, and each such *problem* is solved once for all of them. There are
never more problems than distinct lengths, so the search cost does not grow with the corpus.

Each problem is evolved on a ring of islands, one task per island. Between epochs, a shuffle migrates a copy
of every island's best packing to the next island.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txrisk.llm.bin_evolution import Island
from txrisk.operators.joins import skew_aware_join
from txrisk.operators.ordering import number_rows
from txrisk.session import as_table, materialize, get_shuffle_partitions

_PACKINGS_SCHEMA = "problem long, island long, fitness array<long>, bins array<long>"


@dataclass(frozen=True)
class PackingSettings:
    """Genetic algorithm settings: each island keeps ``population`` packings and breeds ``children`` per epoch."""

    shard_pieces: int = 16_384
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 40
    seed: int = 42


def pack(
    pieces: DataFrame, capacity: int, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous, zero-based ``offset`` within that sequence.

    Requires ``doc_id`` and ``length``; other columns pass through. No sequence exceeds ``capacity``, and no
    shard uses more sequences than best-fit decreasing would. Duplicate rows and null ids are packed normally.
    Both output columns are null if the length is null or outside 1 to ``capacity``. Existing columns with
    the same names are overwritten. Empty input returns an empty DataFrame.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed = pieces.select(
        monotonically_increasing_id().alias("key"), struct("*").alias("piece")
    )
    keyed = as_table(keyed)
    length = col("piece.length").cast("long")
    is_short = coalesce(length.between(1, capacity - 1), lit(False))
    # Full-length pieces get odd sequence ids and shared sequences get even ones, so they never collide.
    standalone = keyed.where(~is_short).select(
        "piece.*",
        when(length == capacity, 2 * col("key") + 1).alias("sequence_id"),
        when(length == capacity, lit(0).cast("long")).alias("offset"),
    )
    short = keyed.where(is_short).select(
        "key", length.alias("length"), xxhash64("piece.doc_id").alias("draw")
    )
    histogram = np.array(
        sorted(short.groupBy("length").count().collect()), dtype=np.int64
    )
    if not len(histogram):
        return standalone

    ranked = number_rows(short, ["length", "draw", "key"], "rank")
    # The join hints prevent a broadcast: these sides have one row per piece despite their small size estimates.
    placements = ranked.join(
        _assign_sequence_ids(pieces.sparkSession, histogram, capacity, settings).hint(
            "merge"
        ),
        "rank",
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("rank"))
    )
    placements = placements.select(
        "key", "sequence_id", (end_offset - col("length")).alias("offset")
    ).hint("shuffle_hash")
    return standalone.union(
        keyed.where(is_short)
        .join(placements, "key")
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    columns = [
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    ]
    return (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", *columns)
    )


def _assign_sequence_ids(
    spark: SparkSession, histogram: np.ndarray, capacity: int, settings: PackingSettings
) -> DataFrame:
    """Map each 1-based ``rank`` to a ``sequence_id``, given a histogram of piece lengths."""
    lengths = histogram[:, 0]
    cum_counts = np.cumsum(histogram[:, 1])
    num_shards = math.ceil(cum_counts[-1] / settings.shard_pieces)
    # A shard differs from the previous one only at a boundary between lengths. Its index is the problem id.
    problems = np.unique(np.append(cum_counts % num_shards, 0)).tolist()

    def run_epoch(key: tuple, incoming: pa.Table) -> pa.Table:
        problem, island_id, epoch = (part.as_py() for part in key)
        sizes = lengths[
            np.searchsorted(
                cum_counts, np.arange(problem, cum_counts[-1], num_shards), side="right"
            )
        ]
        island = Island(
            sizes,
            capacity,
            np.random.default_rng([settings.seed, problem, island_id, epoch]),
        )
        packings = sorted(
            (bins.values.to_numpy() for bins in incoming["bins"].drop_null()),
            key=np.ndarray.tobytes,
        )
        evolved = island.evolve(
            packings or island.founders(settings.population),
            settings.population,
            settings.children,
        )
        evolved, islands = [*evolved, evolved[0]], [island_id] * len(evolved) + [
            (island_id + 1) % settings.islands
        ]
        fitness = [island.fitness(packing) for packing in evolved]
        return pa.table(
            {
                "problem": [problem] * len(evolved),
                "island": islands,
                "fitness": fitness,
                "bins": evolved,
            }
        )

    problem_ids = from_json(lit(str(problems)), "array<long>")
    packings = spark.range(settings.islands, numPartitions=1).select(
        explode(problem_ids).alias("problem"),
        col("id").alias("island"),
        lit(None).cast("array<long>").alias("bins"),
    )
    num_partitions = min(
        len(problems) * settings.islands, get_shuffle_partitions(spark)
    )
    for epoch in range(settings.epochs):
        islands = packings.repartition(num_partitions, "problem", "island").withColumn(
            "epoch", lit(epoch)
        )
        packings = islands.groupBy("problem", "island", "epoch").applyInArrow(
            run_epoch, _PACKINGS_SCHEMA
        )
    best = materialize(
        packings.groupBy("problem").agg(
            F.max(struct("fitness", "bins"))["bins"].alias("bins")
        )
    )

    shard = col("id")
    shard_problems = spark.range(num_shards).select(
        shard, array_max(F.filter(problem_ids, lambda x: x <= shard)).alias("problem")
    )
    slots = skew_aware_join(shard_problems, best, ["problem"]).select(
        shard, posexplode("bins").alias("slot", "bin")
    )
    return slots.select(
        (col("slot").cast("long") * num_shards + shard + 1).alias("rank"),
        (2 * (col("bin") * num_shards + shard)).alias("sequence_id"),
    )
